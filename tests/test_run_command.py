"""The run-by-name command: its catalogue and one run writing parquet."""

import pytest

from laneflow.plans.run import catalog, main
from tests.helpers import rows


def test_run_writes_a_new_folder(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    main(["exit_counts", folder, f"{scratch}/out"])
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(catalog()["exit_counts"](
        spark, folder))
    with pytest.raises(Exception):
        main(["exit_counts", folder, f"{scratch}/out"])

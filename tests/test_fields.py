"""Field validation of raw report lines, against a plain-Python rule."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laneflow.sources.lines import EXIT_FIELDS, SEGMENT_FIELDS, SPEEDER_FIELDS, line_checks

INT_MIN, INT_MAX = -2147483648, 2147483647


def python_field(piece):
    """The validity rule written directly: sign, decimal digits, 32-bit range."""
    if piece is None or piece == "":
        return None
    body = piece[1:] if piece[0] in "+-" else piece
    if body == "" or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    value = int("".join(str(unicodedata.decimal(c)) for c in body))
    value = -value if piece[0] == "-" else value
    return value if INT_MIN <= value <= INT_MAX else None


def python_checks(line):
    pieces = line.split(",")

    def ok(fields):
        return all(i < len(pieces) and python_field(pieces[i]) is not None for i in fields)

    return ok(EXIT_FIELDS), ok(SPEEDER_FIELDS), ok(SEGMENT_FIELDS)


def spark_checks(spark, lines):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)],
                               "file_name string, line_no int, value string")
    got = {r["line_no"]: (r["exit_ok"], r["speeder_ok"], r["segment_ok"])
           for r in line_checks(df).collect()}
    return [got[i] for i in range(len(lines))]


# Malformed lines made up for the test, with the outcome per job
# (exit count, speeder report, segment speeds).
CASES = [
    ("1,2,3,4,4,0,7", (True, True, True)),           # no pos
    ("1,2,3,4,4,0,7,8,9", (True, True, True)),       # extra field
    ("1,x,3,4,4,0,7,8", (True, False, False)),       # bad vid
    ("1,2,3,4,4", (True, False, False)),             # five fields
    ("x,2,3,4,4,0,7,8", (False, False, False)),      # bad time
    (",2,3,4,4,0,7,8", (False, False, False)),       # empty time
    ('"1",2,3,4,4,0,7,8', (False, False, False)),    # quoted field
    ("2147483648,2,3,4,4,0,7,8", (False, False, False)),  # beyond 32 bits
    ("-2147483648,2,3,4,4,0,7,8", (True, True, True)),    # smallest int
    ("time,vid,spd,xway,lane,dir,seg,pos", (False, False, False)),  # header
    (" 1,2,3,4,4,0,7,8", (False, False, False)),     # leading space
    ("1,2,3,4,4 ,0,7,8", (False, True, True)),       # trailing space in lane
    ("", (False, False, False)),                     # blank line
    ("+1,2,3,4,4,0,7,8", (True, True, True)),        # plus sign
    ("１,２,3,4,4,0,7,8", (True, True, True)),        # fullwidth digits
    ("1,2,3,4,4,0,7\r", (True, False, False)),       # carriage return in seg
    ("1,2,3,4,4,0,+,8", (True, False, False)),       # sign without digits
    ("0001,2,3,4,4,0,7,8", (True, True, True)),      # leading zeros
]


def test_malformed_line_cases(spark):
    got = spark_checks(spark, [line for line, _ in CASES])
    assert got == [expected for _, expected in CASES]


def test_cases_agree_with_python_rule():
    assert [python_checks(line) for line, _ in CASES] == [e for _, e in CASES]


piece = st.one_of(
    st.integers(min_value=-2**33, max_value=2**33).map(str),
    st.integers(min_value=0, max_value=99).map(lambda n: "+" + str(n)),
    st.text(alphabet="0123456789+- x\"١٢３𝟘", max_size=6),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(piece, min_size=0, max_size=9).map(",".join), min_size=1,
                max_size=40))
def test_random_lines_agree_with_python_rule(spark, lines):
    assert spark_checks(spark, lines) == [python_checks(line) for line in lines]


def test_every_unicode_digit_maps_to_its_value(spark):
    from laneflow.functions.fields import ASCII_DIGITS, UNICODE_DIGITS
    assert len(UNICODE_DIGITS) == len(ASCII_DIGITS)
    assert all(unicodedata.decimal(c) == int(d) for c, d in zip(UNICODE_DIGITS, ASCII_DIGITS))
    df = spark.createDataFrame([(UNICODE_DIGITS,)], "v string")
    from laneflow.functions.fields import normalized_line
    assert df.select(normalized_line(F.col("v"))).first()[0] == ASCII_DIGITS

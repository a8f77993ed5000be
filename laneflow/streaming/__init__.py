"""The report operators as Structured Streaming queries.

The same operator functions run on a streaming DataFrame when given an
event-time bucket strategy: event time is the report's ``time`` in seconds,
the watermark is set after the operator's filter, and append mode emits each
window exactly once, after it closes.  Output goes to file sinks whose commit
log makes every micro-batch exactly-once across failures and restarts.  Jobs whose
open windows would be too much state hold the reports in a table until their hours
close (``held``).
"""

"""Row-level and window expressions, built as Spark SQL strings.

Jobs apply the same formula to dozens of channels. SQL strings send the whole projection to Spark in one
call, whereas ``Column`` objects need several calls per channel. Column names must be plain identifiers.
"""

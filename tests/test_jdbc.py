"""The sliced JDBC reader's plumbing, checked against a recording stub of ``spark.read``.

No database is started; the stub records what the reader asks Spark's
JDBC source for.
"""

from __future__ import annotations

from wharf.sources.jdbc import read_sliced


class Frame:
    def __init__(self, log, rows=None):
        self.log = log
        self.rows = rows or []

    def first(self):
        return self.rows[0] if self.rows else None

    def select(self, *cols):
        self.log.append(("select", cols))
        return self

    def where(self, cond):
        self.log.append(("where", cond))
        return self


class Reader:
    def __init__(self, log, bounds):
        self.log = log
        self.bounds = bounds

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.log.append(("jdbc", table, column, lowerBound, upperBound, numPartitions, dict(properties or {})))
        if table.startswith("(SELECT MIN("):
            return Frame(self.log, [self.bounds])
        return Frame(self.log)


class Session:
    def __init__(self, bounds):
        self.log = []
        self.read = Reader(self.log, bounds)


def test_bounds_are_read_and_slices_cover_the_whole_range():
    s = Session({"lo": 5, "hi": 104})
    read_sliced(s, "jdbc:made-up://host/db", "transactions", "transaction_id", 8,
                columns=["transaction_id", "memo"], where="status = 'Open'", properties={"user": "u"})
    bounds_call, read_call = s.log[0], s.log[1]
    assert bounds_call[1] == "(SELECT MIN(transaction_id) AS lo, MAX(transaction_id) AS hi FROM transactions) bounds"
    _, table, column, lo, hi, parts, props = read_call
    assert (table, column, lo, hi, parts) == ("transactions", "transaction_id", 5, 105, 8)
    assert props["user"] == "u" and props["fetchsize"] == "10000"
    assert s.log[2] == ("select", ("transaction_id", "memo")) and s.log[3] == ("where", "status = 'Open'")


def test_empty_table_is_read_in_one_piece_and_given_bounds_skip_the_query():
    s = Session({"lo": None, "hi": None})
    read_sliced(s, "jdbc:made-up://host/db", "t", "id", 4)
    assert s.log[1][2] is None
    s2 = Session({"lo": 0, "hi": 0})
    read_sliced(s2, "jdbc:made-up://host/db", "t", "id", 4, bounds=(1, 10))
    assert len(s2.log) == 1 and s2.log[0][3:6] == (1, 11, 4)

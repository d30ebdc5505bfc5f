"""Values that fall right on an edge: tied remainders and bin bounds."""
from tickersift.operators.profile import equal_width_histogram


def test_lengths_on_a_bound_open_the_next_bin(spark):
    for top, bins in ((46, 30), (7, 3), (100, 50), (1, 1)):
        rows = spark.createDataFrame([("words", x) for x in range(top + 1)], "measure string, x long")
        found = equal_width_histogram(rows, {"words": bins}).orderBy("bin").collect()
        assert sum(r.posts for r in found) == top + 1
        for r in found:
            want = sum(r.lower <= x < r.upper or (r.bin == bins and x == top) for x in range(top + 1))
            assert r.posts == want, r

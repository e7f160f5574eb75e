from pyspark.sql import functions as F

from keelson.functions.sizes import readable_size

SIZES = {None: None, 0: "0 bytes", 10239: "10239 bytes", 10240: "10 kB", 10751: "10 kB", 10752: "11 kB", -20480: "-20 kB",
         8 << 20: "8192 kB", 10 << 20: "10 MB", 100 << 40: "100 TB", 5000 << 50: "5000 PB"}


def test_readable_sizes(spark):
    rows = spark.createDataFrame([(n,) for n in SIZES], "n long").select("n", readable_size(F.col("n")).alias("text"))
    assert {r.n: r.text for r in rows.collect()} == SIZES

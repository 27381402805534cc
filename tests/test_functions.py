from pyspark.sql import functions as F

from tidemark.functions.hashing import bitmap_offset
from tidemark.functions.time import local_day, local_day_start, utc_text


def test_bitmap_offset_vectors(spark):
    ids = [0, 1035, 543462, 937166, 9223372036854775807, 4596072, 6210800, -5]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = dict(df.select("id", bitmap_offset("id").alias("o")).collect())
    assert got[0] == 48
    assert got[1035] == 11303841
    assert got[543462] == 398203944
    assert got[937166] == 5543688
    assert got[9223372036854775807] == 206843804
    assert got[4596072] == got[6210800] == 4844249


def _wrapping_hash(text, seed=61, bits=1 << 29):
    h = 0
    for ch in text:
        h = (h * seed + ord(ch)) & 0xFFFFFFFF
        if h >= 1 << 31:
            h -= 1 << 32
    return h & (bits - 1)


def test_bitmap_offset_equals_32bit_wrapping(spark):
    ids = [7, 12345678901, -987654321, 2 ** 40 + 17, 999999999999]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for i, o in df.select("id", bitmap_offset("id").alias("o")).collect():
        assert o == _wrapping_hash(str(i))
    small = df.select("id", bitmap_offset("id", bits=64).alias("o")).collect()
    assert all(o == _wrapping_hash(str(i), bits=64) for i, o in small)


def test_local_day_resets_at_16_utc(spark):
    # 2024-11-29 15:59:59 UTC is still 2024-11-29 at UTC+8 minus one second of midnight.
    df = spark.createDataFrame([(1732895999,), (1732896000,)], "ts bigint")
    rows = df.select(local_day("ts").cast("string"), local_day_start("ts"), utc_text(F.col("ts"))).collect()
    assert rows[0][0] == "2024-11-29" and rows[1][0] == "2024-11-30"
    assert rows[1][1] == 1732896000 and rows[0][1] == 1732896000 - 86400
    assert rows[1][2] == "2024-11-29 16:00:00"

"""Cut a dataset into shards of bounded size by extendible hashing.

A row belongs to the shard named by the first bits of its hash. All rows
start in one shard; a shard over the byte limit is split on the next bit,
and only those are, until every shard fits. Growing data thus splits the
shards that grew and leaves the others as they are.

The splits are found from bytes summed by hash prefix, never from rows
gathered in one place. Rows find their shard through a directory indexed by
the hash's first bits; each entry lists the few shards that start with them.

Rows with one and the same hash are exact repeats. If they alone exceed the
limit, they are numbered and dealt out evenly over further shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import packed, table, unpacked
from crashlens.session import stored

SHARD_BYTES = 32 << 20
STEP_BITS = 8  # bits resolved by one pass over the rows' sizes
HASH_BITS = 64
BROADCAST_SHARDS = 200_000  # largest directory that is sent to every task


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The shards of ``sizes`` (``hash``, ``bytes``): ``bits``, ``prefix`` and ``shard_bytes``.

    A shard holds the hashes whose first ``bits`` bits are ``prefix``. Only
    where equal hashes exceed the limit together is a shard larger, and then
    it has all 64 bits.
    """
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("shard_bytes"))
    if total.first()[0] <= limit:
        return total.select(F.lit(0).alias("bits"), F.lit(0).cast("long").alias("prefix"),
                            "shard_bytes")
    shards, frontier = None, sizes
    for depth in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        prefix = F.shiftrightunsigned("hash", HASH_BITS - depth)
        longest = frontier.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"))
        dropped = F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS - 1))).alias("dropped")
        sums = stored(longest.select("prefix", "bytes", dropped)
                             .groupBy((depth - F.col("dropped")).alias("bits"),
                                      F.expr("shiftrightunsigned(prefix, dropped)").alias("prefix"))
                             .agg(F.sum("bytes").alias("shard_bytes")), "shard-sums")
        over = sums.where(F.col("shard_bytes") > limit)
        # Halves of a shard over the limit; those of the last pass's oversized shards come first.
        halves = sums.withColumn("half_of", F.shiftrightunsigned("prefix", 1)).join(
            over.select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("half_of")),
            ["bits", "half_of"], "left_semi")
        halves = halves.drop("half_of").unionByName(
            sums.where(F.col("bits") == depth - STEP_BITS + 1))
        final = F.lit(depth == HASH_BITS) & (F.col("bits") == depth)
        fitting = halves.where((F.col("shard_bytes") <= limit) | final)
        shards = fitting if shards is None else shards.unionByName(fitting)
        oversized = over.where(F.col("bits") == depth).select("prefix")
        if depth == HASH_BITS or oversized.isEmpty():
            return shards
        frontier = stored(frontier.withColumn("prefix", prefix).join(oversized, "prefix", "left_semi")
                                  .drop("prefix"), "oversized-shards")


def assign_shards(rows: DataFrame, keys: list[str], limit: int = SHARD_BYTES) -> DataFrame:
    """Append ``shard`` (hash bits as text) and ``shard_bytes`` to every row.

    The hash is taken over ``keys``, and a row's bytes are those of its keys
    as text. Shards hold at most ``limit`` bytes; a row that alone is larger
    gets a shard of its own. Nulls are values like any other. Where equal
    rows exceed the limit together, a number after a dash tells their shards
    apart, and it is left open which of the equal rows gets which number.
    Existing columns of the two names are replaced. No rows give no rows.
    """
    rows = rows.drop("shard", "shard_bytes")
    weight = sum((F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)).cast("long")
                  for k in keys), F.lit(0).cast("long"))
    hashed = F.xxhash64(*[F.col(k) for k in keys], *[F.col(k).isNull() for k in keys])
    sizes = stored(rows.select(hashed.alias("hash"), weight.alias("bytes")), "row-sizes")
    directory = stored(shard_directory(sizes, limit), "shards")
    shards = directory.count()
    if shards == 1 and directory.first()["bits"] == 0:
        return rows.withColumn("shard", F.lit("")).withColumn(
            "shard_bytes", F.lit(directory.first()["shard_bytes"]))
    placed = _look_up(rows.select(packed(rows), hashed.alias("hash"), weight.alias("bytes")),
                      directory, shards)
    if not directory.where((F.col("bits") == HASH_BITS) & (F.col("shard_bytes") > limit)).isEmpty():
        placed = _deal_repeats(placed, limit)
    return unpacked(placed, "shard", "shard_bytes")


def _look_up(rows: DataFrame, directory: DataFrame, shards: int) -> DataFrame:
    """Give each row the shard that its hash starts with."""
    index = max(1, shards.bit_length() - 1)
    # A shard with fewer bits than the index stands under each entry that starts with them.
    entries = (directory
               .withColumn("free", F.greatest(F.lit(index) - F.col("bits"), F.lit(0)))
               .withColumn("fill", F.expr("explode(sequence(0L, shiftleft(1L, free) - 1))"))
               .select(F.expr(f"""shiftrightunsigned(shiftleft(prefix, free),
                                                     greatest(bits - {index}, 0)) + fill""")
                        .alias("entry"),
                       F.struct("bits", "prefix", "shard_bytes").alias("one"))
               .groupBy("entry").agg(F.collect_list("one").alias("shards")))
    if shards <= BROADCAST_SHARDS:
        entries = F.broadcast(entries)
    found = F.expr(
        f"filter(shards, s -> shiftrightunsigned(hash, {HASH_BITS} - s.bits) = s.prefix)[0]")
    return (rows.withColumn("entry", F.shiftrightunsigned("hash", HASH_BITS - index))
                .join(entries, "entry")
                .select("row", "bytes", found.alias("found"))
                .select("row", "bytes",
                        F.expr("lpad(bin(found.prefix), found.bits, '0')").alias("shard"),
                        "found.shard_bytes"))


def _deal_repeats(placed: DataFrame, limit: int) -> DataFrame:
    """Number the equal rows of each overfull shard, and cut the numbers into runs that fit."""
    over = (F.length("shard") == HASH_BITS) & (F.col("shard_bytes") > limit)
    numbered = stored(placed.where(over).withColumn("id", F.monotonically_increasing_id()),
                      "repeated-rows").withColumn("task", F.shiftright("id", 33))
    per_task = numbered.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("task")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("id")) - 1
    room = F.greatest(F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1))), F.lit(1))
    rest = F.col("shard_bytes") - F.col("part") * room * F.col("bytes")
    dealt = (numbered.withColumn("within", within)
                     .join(per_task.select("shard", "task", before.alias("before")),
                           ["shard", "task"])
                     .withColumn("part", F.floor((F.col("before") + F.col("within")) / room))
                     .withColumn("shard_bytes", F.least(rest, room * F.col("bytes")))
                     .withColumn("shard", F.concat("shard", F.lit("-"), F.col("part"))))
    return placed.where(~over).unionByName(dealt.select(placed.columns))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=...`` below ``path``, as one file."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with the shard's bytes of text and ids."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(documents, ["doc_id", "text"]).select("doc_id", "shard", "shard_bytes")

"""Records entered more than once under slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.groups import linked_groups
from stratum.session import fresh_dir

PIECE = 3  # characters
DEEPEST = 4  # pieces in a key at most


def plain_name(name: Column) -> Column:
    """A name in lower case, without outer white space and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \\t\\r\\n]+", " "))


def name_pieces(name: Column) -> Column:
    """The distinct substrings of three characters; a shorter name is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(name, start, PIECE)))


def _ranked_pieces(names: DataFrame, percent: int) -> DataFrame:
    """Per name its ``size``, its rarest pieces, rarest first, and ``bits`` that sum all of them up."""
    each = names.select("node", F.explode("pieces").alias("piece"))
    spread = each.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ranked = each.join(spread, "piece").select("node", "names", F.xxhash64("piece").alias("piece")).groupBy("node").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.sort_array(F.collect_list(F.struct("names", "piece"))).alias("ranked"),
        F.expr("bit_or(shiftleft(1L, cast(pmod(piece, 64) as int)))").alias("bits"),
    )
    missing = F.floor(F.col("size") * (100 - percent) / 100).cast("int")
    rarest = F.slice(F.col("ranked.piece"), F.lit(1), missing + DEEPEST)
    return ranked.select("node", "size", "bits", missing.alias("missing"), rarest.alias("rarest"))


def name_keys(names: DataFrame, percent: int) -> DataFrame:
    """Keys under which two similar names meet: their first shared pieces in order of rarity.

    One shared piece is the key where few names have it.  Where many do, the
    next shared piece is added, and so on, so that keys stay rare however
    common single pieces are.
    """
    spark = names.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, "names")
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    ranked = stored(_ranked_pieces(names, percent))
    keys = ranked.withColumns({"key": F.lit(0).cast("long"), "at": F.lit(0)})
    found = None
    for depth in range(1, DEEPEST + 1):
        # Of its pieces before the last one in the key, a name may miss so many in the other name.
        following = F.slice("rarest", F.col("at") + 1, F.greatest(F.col("missing") + depth - F.col("at"), F.lit(0)))
        keys = keys.select("node", "size", "bits", "missing", "rarest", "key", "at", F.posexplode(following)).select(
            "node", "size", "bits", "missing", "rarest",
            F.xxhash64("key", "col").alias("key"), (F.col("at") + F.col("pos") + 1).alias("at"),
        )
        ready = keys
        if depth < DEEPEST:
            # Longer keys cost a row for each piece that may follow, shorter ones a comparison for each name.
            per_key = keys.groupBy("key").agg(F.count(F.lit(1)).alias("names"), F.avg("size").alias("size"))
            common = stored(per_key.where(F.col("names") > 10 * F.col("size")).select("key"))
            # Names with hardly more pieces than the key may share no further one.
            short = keys.where(F.col("size") * percent <= 100 * depth).join(common, "key", "left_semi")
            ready = keys.join(common, "key", "left_anti").unionByName(short)
            keys = keys.join(common, "key", "left_semi")
        ready = ready.select("key", "node", "size", "bits")
        found = ready if found is None else found.unionByName(ready)
    return stored(found)


def similar_names(names: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs ``a < b`` of names that share at least ``percent`` of the pieces of both together.

    ``names`` has a long ``node`` and its ``pieces``.  Names that meet under a key of
    rare pieces are compared by their bits, and in full where these leave room
    for enough shared pieces.  No pair is lost, however common a piece is.
    """
    keys = name_keys(names, percent)
    a, b = keys.alias("a"), keys.alias("b")
    # A bit that only one name has stands for at least one piece that only this name has.
    apart = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    room = apart * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & room)
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    left = names.select(F.col("node").alias("a"), F.col("pieces").alias("of_a"))
    right = names.select(F.col("node").alias("b"), F.col("pieces").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b")
    return pairs.join(left, "a").join(right, "b").where(shared * (100 + percent) >= both * percent).select("a", "b")


def duplicate_groups(records: DataFrame, key: str, name: str, percent: int = 80) -> DataFrame:
    """Records whose names are alike, directly or through others: ``key``, ``root``, ``group_size``.

    ``key`` is a long that tells records apart; ``root`` is the smallest one of the group.
    Equal names are compared once, so a name that very many records bear is no
    burden.  NULL and empty names match nothing.  Records alone in their group
    are left out.
    """
    spark = records.sparkSession
    known = records.select(F.col(key).alias("record"), plain_name(F.col(name)).alias("plain")).where("plain != ''")
    folder = fresh_dir(spark, "names")
    known.groupBy("plain").agg(F.min("record").alias("node")).withColumn("pieces", name_pieces(F.col("plain"))).write.parquet(folder)
    names = spark.read.parquet(folder)
    groups = linked_groups(similar_names(names.select("node", "pieces"), percent))
    roots = names.join(groups, F.col("node") == F.col("member"), "left").select(
        "plain", F.coalesce("root", "node").alias("root")
    )
    members = known.join(roots, "plain").select(F.col("record").alias(key), "root")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return members.join(sizes, "root").select(key, "root", "group_size")

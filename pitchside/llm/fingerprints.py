"""Document fingerprints that tell how much two versions of a text differ.

A text is cut into short passages after words that their hash selects, so an
insertion changes only the passages around it. Each passage's digest goes into three
cells of an invertible Bloom lookup table: the cells keep a count, the XOR of the
digests and the XOR of their check values. Subtracting the tables of two texts
cancels what they share. What is left is peeled: a cell that holds a single
digest gives it away, and taking it out of its other cells frees more.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import checkpoint_dir

#: One word in so many ends a passage: among a text's first words, and after them.
FIRST_WORDS, FIRST_SPACING, SPACING = 16, 2, 8
#: A passage ends at the mark (U+0000) behind a selected word, or after 500 characters.
PASSAGE = r"[^\x00]{1,500}\x00?"
TABLES = 3


def passages(text: Column) -> Column:
    """A text's passages in order; none for null and blank texts. The first ones are shorter, so that short texts have several too."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+\s*"), F.lit(0))
    spacing = lambda place: F.when(place < FIRST_WORDS, FIRST_SPACING).otherwise(SPACING)
    marked = F.transform(words, lambda word, place: F.when(F.pmod(F.hash(word), spacing(place)) == 0, F.concat(word, F.lit("\0"))).otherwise(word))
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit(PASSAGE), F.lit(0))


def passage_digests(text: Column) -> Column:
    """The distinct 32-bit digests of a text's passages."""
    return F.array_distinct(F.transform(passages(text), lambda p: F.hash(p)))


def estimated_difference(first: Column, second: Column, one_in: int = 8) -> Column:
    """About how many digests only one of two lists holds, judged by one digest in ``one_in``."""
    sample = lambda digests: F.filter(digests, lambda d: F.pmod(d, F.lit(one_in)) == 0)
    only = lambda a, b: F.size(F.array_except(sample(a), sample(b)))
    return one_in * (only(first, second) + only(second, first))


def _cell(digest: Column, table: int, cells: Column) -> Column:
    """The digest's cell in one of the three tables of ``cells`` cells, numbered through."""
    return F.pmod(F.xxhash64(F.lit(table), digest), cells).cast("int") + cells * table


def _check(digest: Column) -> Column:
    return F.hash(F.lit("check"), digest)


def table_cells(passages: Column) -> Column:
    """Cells in each of the three tables for a text with so many passages: 16, doubled for as long as a cell has over 2.25 passages.

    That is room for every third passage to change. A table folds to a smaller
    size by adding up the cells whose numbers leave the same remainder, so the
    fingerprints of a short and a long text can be subtracted too.
    """
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(passages / 36)))
    return (16 * F.pow(F.lit(2), doublings)).cast("int")


def fingerprints(pairs: DataFrame) -> DataFrame:
    """The tables of both texts of every ``pair``: per cell count, digests and check values in hexadecimal.

    ``pairs`` is as for ``likeness``. Returns ``pair`` and the three tables, one
    after the other, of its ``first`` and ``second`` digests.
    """
    nothing = F.array(F.lit(None).cast("int"))
    side = lambda number, digests: F.struct(
        F.lit(number).alias("side"), table_cells(F.size(digests)).alias("cells"), F.concat(digests, nothing).alias("keys"))
    texts = _spread(pairs).select("pair", F.inline(F.array(side(0, "first"), side(1, "second"))))
    items = texts.select("pair", "side", "cells", F.explode("keys").alias("key"))
    # the item without a digest stands for every cell, so that empty ones are listed too
    key, cells = F.col("key"), F.col("cells")
    places = F.when(key.isNull(), F.sequence(F.lit(0), TABLES * cells - 1)).otherwise(F.array(*[_cell(key, t, cells) for t in range(TABLES)]))
    filled = items.select(
        "pair", "side", F.explode(places).alias("cell"), F.when(key.isNull(), 0).otherwise(1).alias("n"),
        F.coalesce(key, F.lit(0)).alias("keys"), F.when(key.isNull(), 0).otherwise(_check(key)).alias("checks"))
    table = filled.groupBy("pair", "side", "cell").agg(F.sum("n").alias("n"), F.bit_xor("keys").alias("keys"), F.bit_xor("checks").alias("checks"))
    digits = F.concat_ws(".", F.hex("n"), F.right(F.hex("keys"), F.lit(8)), F.right(F.hex("checks"), F.lit(8)))
    listed = lambda number: F.array_join(
        F.sort_array(F.collect_list(F.when(F.col("side") == number, F.struct("cell", digits.alias("digits")))))["digits"], "-")
    return table.groupBy("pair").agg(listed(0).alias("first"), listed(1).alias("second"))


def _spread(pairs: DataFrame) -> DataFrame:
    """Each pair's rows in one partition; its digests take several times their size as cells, so pairs are spread thin."""
    return pairs.repartition(4 * int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "pair")


def _peeled(pairs: DataFrame, steps: int) -> DataFrame:
    """Number of differing digests of each ``pair``, or null where the cells could not be emptied.

    A step empties the single-digest cells of one table. Each digest has just
    one cell there, so none is taken out twice. Rows of a pair stay in one
    partition from the start. Cell -1 counts what was recovered.
    """
    signed = lambda column, sign: F.transform(column, lambda d: F.struct(d.alias("key"), F.lit(sign).alias("n")))
    nothing = F.array(F.struct(F.lit(None).cast("int").alias("key"), F.lit(0).alias("n")))
    items = _spread(pairs).select(
        "pair", "cells", "total", F.explode(F.concat(signed("first", 1), signed("second", -1), nothing)).alias("item"))
    key = F.col("item.key")
    places = F.when(key.isNull(), F.array(F.lit(-1))).otherwise(F.array(*[_cell(key, t, F.col("cells")) for t in range(TABLES)]))
    state = items.select(
        "pair", "cells", "total", F.explode(places).alias("cell"), F.col("item.n").alias("n"),
        F.coalesce(key, F.lit(0)).alias("keys"), F.when(key.isNull(), 0).otherwise(_check(key)).alias("checks"))

    def summed(rows: DataFrame) -> DataFrame:
        whole = rows.groupBy("pair", "cells", "total", "cell").agg(
            F.sum("n").cast("int").alias("n"), F.bit_xor("keys").alias("keys"), F.bit_xor("checks").alias("checks"))
        return whole.where("cell = -1 OR n != 0 OR keys != 0 OR checks != 0")

    row = lambda cell, n, keys, checks: F.struct(cell.alias("cell"), n.alias("n"), keys.alias("keys"), checks.alias("checks"))
    state = summed(state)
    for step in range(steps):
        table = step % TABLES
        single = (
            (F.floor(F.col("cell") / F.col("cells")) == table) & (F.abs("n") == 1) & (_check(F.col("keys")) == F.col("checks"))
            & (_cell(F.col("keys"), table, F.col("cells")) == F.col("cell"))
        )
        elsewhere = [
            row(_cell(F.col("keys"), t, F.col("cells")), -F.col("n"), F.col("keys"), F.col("checks"))
            for t in range(TABLES) if t != table
        ]
        found = row(F.lit(-1), F.lit(1), F.lit(0), F.lit(0))
        same = row(F.col("cell"), F.col("n"), F.col("keys"), F.col("checks"))
        rows = F.when(single, F.array(found, *elsewhere)).otherwise(F.array(same))
        state = summed(state.select("pair", "cells", "total", F.inline(rows)))
    left = F.count(F.when(F.col("cell") >= 0, 1))
    return state.groupBy("pair", "total").agg(F.when(left == 0, F.sum("n")).alias("difference"))


def likeness(pairs: DataFrame, steps: int = 15, broadcast_pairs: int = 1_000_000) -> DataFrame:
    """How alike two texts are: shared passages as a share of all, from 0 to 1.

    ``pairs`` has a unique long ``pair`` and the digests of both texts in
    ``first`` and ``second``; it is read again for every try, so it must not
    change. Returns ``pair`` and ``likeness``; two texts without passages are
    alike. The first try subtracts the tables of the two fingerprints, folded to
    the smaller size. Where a sample of the digests shows that they differ by
    more than these cells can tell, it takes 5/3 as many cells as both texts have
    passages at once. Where peeling fails, the pair is tried again with that
    many, then with tables three times as large each time, until none is left.
    """
    checkpoint_dir(pairs.sparkSession)
    total = F.size("first") + F.size("second")
    stored = F.least(table_cells(F.size("first")), table_cells(F.size("second")))
    full = F.greatest(F.lit(24), F.ceil(total * 5 / 9).cast("int"))
    fits = estimated_difference(F.col("first"), F.col("second")) <= 2 * stored
    sized = pairs.withColumn("total", total)
    tried = _peeled(sized.withColumn("cells", F.when(fits, stored).otherwise(full)), steps).checkpoint()
    results = tried.where("difference IS NOT NULL")
    factor = 1
    while failures := (failed := tried.where("difference IS NULL").select("pair")).count():
        again = sized.join(F.broadcast(failed) if failures <= broadcast_pairs else failed, "pair", "left_semi")
        tried = _peeled(again.withColumn("cells", full * F.when(fits, factor).otherwise(3 * factor)), steps).checkpoint()
        factor *= 3
        results = results.union(tried.where("difference IS NOT NULL"))
    shared = (F.col("total") - F.col("difference")) / (F.col("total") + F.col("difference"))
    return results.select("pair", F.when(F.col("total") == 0, 1.0).otherwise(shared).alias("likeness"))


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of a later version of each, and how alike they are.

    ``versions`` has ``doc_id``, ``text``, ``edited`` (the later version), a
    row ``number`` and ``following``, the number of another document to compare
    with. Only rows with the same id and text may share a number. Returns
    ``doc_id``, ``n_chars`` (characters of the text), ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty.
    """
    checkpoint_dir(versions.sparkSession)
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    prints = versions.select(
        "doc_id", "number", "following", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        passage_digests(text).alias("own"), passage_digests(edited).alias("later"),
        F.monotonically_increasing_id().alias("pair")).checkpoint()
    versions_of = prints.select("pair", F.col("own").alias("first"), F.col("later").alias("second"))
    near_edited = likeness(versions_of)
    others = prints.select(F.col("number").alias("following"), F.col("own").alias("second")).dropDuplicates(["following"])
    neighbours = prints.select("pair", "following", F.col("own").alias("first")).join(others, "following").drop("following")
    near_next = likeness(neighbours.checkpoint())
    return (
        prints.drop("own", "later").join(near_edited.withColumnRenamed("likeness", "near_edited"), "pair")
        .join(near_next.withColumnRenamed("likeness", "near_next"), "pair")
        .join(fingerprints(versions_of), "pair")
        .select("doc_id", "n_chars", "edited_sha256", F.col("first").alias("fingerprint"),
                F.col("second").alias("edited_fingerprint"), "near_edited", "near_next")
    )

"""Conversations as training sequences that hold shared beginnings only once.

Conversations that begin with the same turns form a tree. Its turns are laid out
depth-first in one sequence of tokens. Every turn gets its position in the
conversation, and the intervals of the sequence that it may attend to: the turns
before it in its own conversation, and nothing of its neighbours.

The tree is built from chains. Every turn belongs to one of the conversations
that pass through it, the one with the least random number. So each conversation
owns the last stretch of its turns, and a path crosses few chains however long it
is. No step needs a whole tree or a whole conversation in one place.
"""

import re
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tokens import TokenEncoder, vocabulary_text
from pitchside.session import shared_dir

TRAINED_ROLE = "assistant"
END_OF_TURN = "</turn>"
TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*)</turn>", re.DOTALL)


def escape(text: str) -> str:
    r"""A text in which no mark of the template and no special token of the vocabulary can stand.

    A backslash goes into each of their beginnings, and backslashes are doubled.
    """
    return re.sub(r"\\|<(?=/?turn|\|)", r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def turn_start(role: str) -> str:
    return f"<turn {escape(role).replace('>', r'\>')}>"


def _running(rows: DataFrame, group: str, agg, combine, **values) -> DataFrame:
    """``rows`` with each value combined over all earlier rows of its ``group``.

    ``rows`` were sorted by ``group`` into ranges, with ``range`` and ``row``
    telling their order. Only a value per range is gathered for a group, so a
    group may fill any number of ranges.
    """
    here = Window.partitionBy("range", group).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    totals = rows.groupBy(F.col(group).alias("_group"), F.col("range").alias("_range")).agg(*[agg(v).alias(f"_{k}") for k, v in values.items()])
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_group", "_range", *[or_zero(agg(f"_{k}").over(earlier)).alias(f"_{k}") for k in values])
    joined = rows.join(carried, (F.col("range") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(rows["*"], *[combine(F.col(f"_{k}"), or_zero(agg(v).over(here))).alias(k) for k, v in values.items()])


def _sorted_into_ranges(df: DataFrame, *order) -> DataFrame:
    """``df`` in a global order, with ``range`` and ``row``; write it before use, as they differ between runs."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()})


def encoded_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Every turn in order as ``tokens``, with the part ``loss_start`` to ``loss_end`` to train on, if any."""
    shared = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(shared.value)
        end = encoder.encode(END_OF_TURN)
        for batch in batches:
            rows = []
            for role, text in zip(batch.pop("role"), batch.pop("text")):
                start, said = encoder.encode(turn_start(role)), encoder.encode(escape(text))
                loss = (len(start) // 4, (len(start) + len(said)) // 4) if role == TRAINED_ROLE else (None, None)
                ids = start + said + end
                rows.append((ids, len(ids) // 4, *loss))
            found = pd.DataFrame(rows, columns=["tokens", "length", "loss_start", "loss_end"], index=batch.index)
            yield pd.concat([batch, found.astype({"loss_start": "Int32", "loss_end": "Int32"})], axis=1)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("said"), F.xxhash64(text, role).alias("said_too"))
    in_order = _sorted_into_ranges(named, F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("said"), F.col("said_too"))
    kept = in_order.select("conv_id", "range", "row", "said", "said_too", "role", "text")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return kept.mapInPandas(encode, f"conv_id {kind}, range int, row long, said long, said_too long, tokens binary, length int, loss_start int, loss_end int")


def write_trees(conversations: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write all conversations to ``path`` as trees that share their common beginnings.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns
    go by ``turn``, nulls last; equal ones, repeated rows among them, follow
    each other in an order of their content. A null role or text is empty, and
    a null ``conv_id`` is a conversation of its own. Long texts are kept
    whole. An empty table gives empty ones. Other columns are not read.

    ``path/segments`` has a row for each turn that is not shared with an
    earlier chain: the ``tree`` and where its sequence has the turn
    (``start``), ``position`` of the first token in its conversation,
    ``tokens`` (little-endian, 32 bits each), the part of them to train on
    (``loss_start`` to ``loss_end``, null for none), and ``attends``, the
    intervals of the sequence before the turn that belong to its conversation.
    ``path/turns`` names the segment (``chain`` and ``place``) of every turn
    of every conversation. ``vocabulary`` is the vocabulary file's text, by
    default the one in TOKENIZER_DIR.
    """
    spark = conversations.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rows = stored(encoded_turns(conversations, vocabulary or vocabulary_text()), "encoded")
    add, mix = lambda a, b: a + b, lambda a, b: a.bitwiseXOR(b)
    placed = _running(rows.drop("tokens"), "conv_id", F.sum, add, place=F.lit(1).cast("long"), position=F.col("length"))
    # the turns up to here, in order, as two 64-bit numbers
    marks = {"node": F.xxhash64("place", "said", "said_too"), "node_too": F.xxhash64("said_too", "place", "said")}
    placed = _running(placed, "conv_id", F.bit_xor, mix, **{f"before_{k}": v for k, v in marks.items()})
    placed = placed.withColumns({k: mix(F.col(f"before_{k}"), v) for k, v in marks.items()})
    placed = stored(placed.select("conv_id", "range", "row", "place", "position", "length", "node", "node_too"), "placed")

    chain = F.struct(F.xxhash64("conv_id").alias("luck"), "conv_id")
    node = ["place", "node", "node_too"]
    turns = stored(placed.join(placed.groupBy(*node).agg(F.min(chain).alias("chain")), node).drop("node", "node_too"), "turns")
    owned = F.col("chain.conv_id").eqNullSafe(F.col("conv_id"))

    # a conversation's path: the chains it follows, and where it enters and leaves each
    steps = turns.groupBy("conv_id", "chain").agg(
        F.min("place").alias("enters"), F.min("position").alias("from"), F.max(F.col("position") + F.col("length")).alias("to"))
    paths = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("enters", "chain", "from", "to"))).alias("path"))
    last = F.element_at("path", -1)
    paths = paths.where(last["chain"]["conv_id"].eqNullSafe(F.col("conv_id")))
    # depth-first: a chain comes whole, then what leaves it, from its end to its beginning
    order = F.transform("path", lambda s: F.struct((-s["enters"]).alias("enters"), s["chain"].alias("chain")))
    chains = paths.select("conv_id", F.col("path")[0]["chain"]["conv_id"].alias("tree"), "path", order.alias("order"), (last["to"] - last["from"]).alias("length"))
    chains = stored(_sorted_into_ranges(chains, "order").drop("order"), "chains")
    begins = stored(_running(chains, "tree", F.sum, add, begins=F.col("length")).select("conv_id", "tree", "path", "begins"), "begins")

    crossed = begins.select("conv_id", F.inline("path")).where(~owned)
    starts = begins.select(F.col("conv_id").alias("c"), F.col("begins").alias("start"))
    above = crossed.join(starts, F.col("chain.conv_id").eqNullSafe(F.col("c"))).groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("start", (F.col("start") + F.col("to") - F.col("from")).alias("end")))).alias("above"))
    above = above.withColumnRenamed("conv_id", "c")
    ready = begins.join(above, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        F.col("conv_id").alias("c"), "tree", "begins", F.element_at("path", -1)["from"].alias("from"), "above")
    start = F.col("begins") + F.col("position") - F.col("from")
    within = F.when(start > F.col("begins"), F.array(F.struct(F.col("begins").alias("start"), start.alias("end")))).otherwise(F.array())
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    segments = turns.where(owned).join(ready, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "range", "row", "tree", start.alias("start"), "position", "chain", "place",
        F.concat(F.coalesce("above", nothing), within.cast("array<struct<start:bigint,end:bigint>>")).alias("attends"))
    whole = segments.join(rows.select("range", "row", "tokens", "length", "loss_start", "loss_end"), ["range", "row"]).drop("range", "row")
    whole.repartitionByRange("tree", "start").sortWithinPartitions("tree", "start").write.parquet(f"{path}/segments")


def read_turns(spark: SparkSession, path: str) -> DataFrame:
    """Every turn of every conversation written to ``path``: ``conv_id``, ``place`` and its segment's tokens."""
    turns = spark.read.parquet(f"{path}/turns").select("conv_id", "place", "chain")
    segments = spark.read.parquet(f"{path}/segments").select("place", "chain", "tokens", "loss_start", "loss_end")
    s = segments.select(F.col("place").alias("p"), F.col("chain").alias("c"), "tokens", "loss_start", "loss_end")
    same = (F.col("place") == F.col("p")) & (F.col("chain.luck") == F.col("c.luck")) & F.col("chain.conv_id").eqNullSafe(F.col("c.conv_id"))
    return turns.join(s, same).drop("p", "c", "chain")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write conversations as trees to the shared folder and return the digests of what reading them back gives."""
    path = shared_dir(conversations.sparkSession, "chat_trees", uuid.uuid4().hex)
    write_trees(conversations, path)
    return conversation_digests(read_turns(conversations.sparkSession, path))


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What the tokens of each conversation say, in short, to compare with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` of role, line break,
    text, line break for every turn, ``loss_chars`` and ``loss_sha256`` of the
    text to train on, and ``formatted_chars``. Turns are read one by one in
    order, so a long conversation takes time but no memory.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary or vocabulary_text())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current, done = TokenEncoder(shared.value), None, []
        for batch in batches:
            for conv_id, ids, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "tokens", "loss_start", "loss_end"))):
                if current is None or current[0] != conv_id:
                    current = [conv_id, 0, sha256(), 0, sha256(), 0]
                    done.append(current)
                formatted = encoder.decode(ids)
                role, text = map(unescape, TURN.fullmatch(formatted).groups())
                trained = unescape(encoder.decode(ids[4 * start : 4 * end])) if start is not None else ""
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(formatted)
            yield table(done[:-1], batch.schema.field("conv_id").type)
            done = done[-1:]
            kind = batch.schema.field("conv_id").type
        if done:
            yield table(done, kind)

    def table(rows: list, kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 6
        digests = {2, 4}
        return pa.record_batch(
            [pa.array([v.hexdigest() for v in c] if i in digests else c, "string" if i in digests else "int64" if i else kind) for i, c in enumerate(columns)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

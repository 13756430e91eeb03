"""Mixing sources of documents to target weights, in shuffled output shards.

Each source is laid out as one long line of words, its documents in a
pseudo-random order, and cut into blocks. A source gives as many blocks as its
target asks for; a line shorter than that starts over. How many blocks of each
source go to which output shard is drawn by a splitting tree: a node halves its
shards and draws the left half's blocks from its own quotas (a multivariate
hypergeometric draw), down to single shards. Every shard so gets an exact
number of blocks, in the proportions that shuffling all blocks would give, and
shuffling is left to do within a shard only.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.session import read_table

WEIGHTS = (1, 2, 3)  # of the sources in code point order, repeating
MOST_REPEATS = 3  # no document is used more often
BLOCK_WORDS = 512
SHARD_WORDS = 1 << 23
SHARD_PARTS = 16  # parts that a shard is written in, a power of two
SEED = 20_240_607
GROUP = 256  # documents whose order is found together


def target_words(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``rank`` and ``target`` to a table of sources (source, source_size).

    Weights share the sum of all sizes. A target stops at ``most`` times its
    source's size and the excess is shared again by weight. In order of their
    limit for one unit of weight, all sources before some point are at their
    limit and all others get the same amount for one unit; the point is found
    from running sums. One row for each source, so one task is enough.
    """
    weight = f"element_at(array({', '.join(map(str, weights))}), CAST((rank - 1) % {len(weights)} + 1 AS INT))"
    return (sources.withColumn("rank", F.expr("row_number() OVER (ORDER BY source ASC NULLS LAST)"))
            .selectExpr("*", f"CAST({weight} AS DOUBLE) AS weight", f"CAST({most} * source_size AS DOUBLE) AS most")
            .selectExpr("*", "row_number() OVER (ORDER BY most / weight, rank) AS turn")
            .selectExpr("*", "(sum(source_size) OVER () - (sum(most) OVER (ORDER BY turn) - most))"
                             " / (sum(weight) OVER () - (sum(weight) OVER (ORDER BY turn) - weight)) AS unit")
            .selectExpr("source", "source_size", "documents", "rank",
                        "least(most, weight * (min(IF(unit <= most / weight, struct(turn, unit), NULL)) OVER ()).unit) AS target"))


def _draw(total: str, marked: str, drawn: str, chance: str) -> str:
    """SQL for a hypergeometric draw: how many of ``marked`` among ``total``
    blocks are in a sample of ``drawn``. ``chance`` (0 to 1) picks the value at
    which the running sum of probabilities passes it. Values further than 8
    standard deviations from the mean have no weight in double precision."""
    given = f"named_struct('t', {total}, 'm', {marked}, 'd', {drawn}, 'u', {chance})"
    mean = "(g.d * g.m / greatest(g.t, 1D))"
    spread = f"(2 + 8 * sqrt({mean} * (1 - g.m / greatest(g.t, 1D)) * (g.t - g.d) / greatest(g.t - 1, 1D)))"
    low = f"CAST(greatest(0D, g.d + g.m - g.t, floor({mean} - {spread})) AS BIGINT)"
    high = f"CAST(least(g.d, g.m, ceil({mean} + {spread})) AS BIGINT)"
    # Probability of x + 1 over that of x.
    step = "(r.m - x) * (r.d - x) / ((x + 1D) * greatest(r.t - r.m - r.d + x + 1D, 1D))"
    total_weight = (f"aggregate(sequence(r.low, r.high), named_struct('w', 1D, 's', 0D), "
                    f"(a, x) -> named_struct('w', a.w * {step}, 's', a.s + a.w), a -> a.s)")
    picked = (f"aggregate(sequence(r.low, r.high), named_struct('w', 1D, 's', 0D, 'n', r.low), (a, x) -> "
              f"named_struct('w', a.w * {step}, 's', a.s + a.w, 'n', a.n + IF(a.s + a.w < r.u * r.sum, 1L, 0L)), "
              f"a -> least(a.n, r.high))")
    ranged = f"named_struct('t', g.t, 'm', g.m, 'd', g.d, 'u', g.u, 'low', {low}, 'high', {high})"
    summed = f"named_struct('t', r.t, 'm', r.m, 'd', r.d, 'u', r.u, 'low', r.low, 'high', r.high, 'sum', {total_weight})"
    return (f"transform(transform(transform(array({given}), g -> {ranged}), r -> {summed}), r -> {picked})[0]")


def split_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Deal the blocks of all sources (rank, blocks) out to ``shards`` shards.

    Returns (rank, shard, blocks). All shards hold equally many blocks in all,
    give or take one, and no block is lost. The tree has one row for each node
    with one number for each source.
    """
    nodes = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("rank", "blocks"))).alias("q")).selectExpr(
        "0L AS low", f"{shards}L AS high", "q.rank AS ranks", "transform(q.blocks, x -> CAST(x AS DOUBLE)) AS quotas")
    chance = f"((pmod(xxhash64({seed}, low, high, size(a.taken)), 9007199254740992L) + 0.5D) / 9007199254740992D)"
    draw = f"CAST({_draw('a.rest', 'k', 'a.want', chance)} AS DOUBLE)"
    for level in range(ceil(shards).bit_length() if shards > 1 else 0):
        if level == 6:  # enough nodes to share out the work
            nodes = nodes.repartition("low")
        nodes = (nodes.selectExpr("*", "(low + high) DIV 2 AS middle", "aggregate(quotas, 0D, (s, k) -> s + k) AS total")
                 .selectExpr("*", "floor(total * (middle - low) / (high - low)) AS want")
                 .selectExpr("*", f"""IF(high - low > 1, aggregate(quotas,
                     named_struct('rest', total, 'want', CAST(want AS DOUBLE), 'taken', CAST(array() AS ARRAY<DOUBLE>)),
                     (a, k) -> transform(array({draw}), h -> named_struct(
                         'rest', a.rest - k, 'want', a.want - h, 'taken', array_append(a.taken, h)))[0],
                     a -> a.taken), quotas) AS left""")
                 .selectExpr("ranks", """explode(IF(high - low > 1,
                     array(named_struct('low', low, 'high', middle, 'quotas', left),
                           named_struct('low', middle, 'high', high, 'quotas', zip_with(quotas, left, (x, y) -> x - y))),
                     array(named_struct('low', low, 'high', high, 'quotas', quotas)))) AS node""")
                 .selectExpr("node.low", "node.high", "ranks", "node.quotas"))
    return (nodes.selectExpr("low AS shard", "explode(arrays_zip(ranks, quotas)) AS q")
            .selectExpr("q.ranks AS rank", "shard", "CAST(q.quotas AS BIGINT) AS blocks"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """Choose how often each document enters the mix, and where.

    Returns one row for each use of a document: row (a number of the input row),
    doc_id, text_hash, size (words), source_size, target (words of its source in
    the mix), repeat (0 for the first use), taken (words used, from the start of
    the text), shard, and place (order within the shard). A document that
    is not used has one row with taken 0 and no shard. Only the last document
    drawn from a source is cut, so its words meet the target. Null texts and
    texts without words are never used; a null source is a source of its own;
    repeated rows are drawn each for itself. Equal input gives an equal mix.
    """
    text = F.col("text").cast("string")
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    sources = stored(target_words(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), weights, most).selectExpr(
        "*", "CAST(round(target) AS BIGINT) AS wanted",
        f"greatest(1L, least({BLOCK_WORDS}L, source_size DIV 1000)) AS block_words"))
    named = sources.select(F.col("source").alias("name"), "rank", "source_size", "documents", "target", "wanted", "block_words")

    # Position of each document in its source's line: running sums over groups of documents, then within a group.
    dealt = rows.join(named, rows.source.eqNullSafe(named.name)).selectExpr(
        "*", f"xxhash64({seed}, doc_id) AS dice").selectExpr("*", f"pmod(dice, documents DIV {GROUP} + 1) AS part")
    parts = dealt.groupBy("rank", "part").agg(F.sum("size").alias("words")).selectExpr(
        "rank", "part", "sum(words) OVER (PARTITION BY rank ORDER BY part) - words AS before")
    line = dealt.join(parts, ["rank", "part"]).selectExpr(
        "*", "before - size + sum(size) OVER (PARTITION BY rank, part ORDER BY dice, doc_id, size, row"
             " ROWS UNBOUNDED PRECEDING) AS start")
    uses = (line.selectExpr("*", f"explode(sequence(0, {most - 1})) AS repeat")
            .selectExpr("*", "greatest(0L, least(size, wanted - repeat * source_size - start)) AS taken")
            .where("taken > 0 OR repeat = 0")
            .selectExpr("*", "IF(taken > 0, (repeat * source_size + start) DIV block_words, NULL) AS block"))

    quotas = sources.selectExpr("rank", "CAST(ceil(wanted / block_words) AS BIGINT) AS blocks")
    words = rows.agg(F.sum("size")).first()[0] or 0
    blocks = (split_quotas(quotas, max(1, -(-words // shard_words)), seed)
              .selectExpr("rank", "shard", "blocks", "sum(blocks) OVER (PARTITION BY rank ORDER BY shard) - blocks AS first")
              .where("blocks > 0").selectExpr("rank", "shard", "explode(sequence(first, first + blocks - 1)) AS block"))
    # The optimizer takes what is unfolded from a few rows for small, but blocks grow with the corpus.
    return uses.join(blocks.hint("merge"), ["rank", "block"], "left").selectExpr(
        "row", "doc_id", "text_hash", "size", "source_size", "target", "repeat", "taken", "shard",
        f"xxhash64({seed}, dice, repeat) AS place")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are used, each
    shard's rows shuffled and dealt in that order to ``SHARD_PARTS`` parts. The cut document of a source keeps its
    first words, joined by one space."""
    uses = mix_sources(docs.select("doc_id", "text", "source"), **options).where("taken > 0")
    # One key for both sides and for the copies, so that texts are dealt out once.
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("doc_id").isNull()).alias("key")
    uses = uses.select(key, "text_hash", "size", "taken", "shard", "place")
    # Equal rows are interchangeable: each use is joined with one of them.
    texts = docs.select(F.struct("*").alias("row"), key, F.xxhash64(F.col("text").cast("string")).alias("text_hash")) \
        .dropDuplicates(["key", "text_hash"])
    found = texts.join(uses.hint("merge"), ["key", "text_hash"])
    text = F.col("row.text")
    cut = F.array_join(F.slice(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != ""), 1, F.col("taken").cast("int")), " ")
    text = F.when(F.col("taken") < F.col("size"), cut).otherwise(text)
    part = F.shiftright("place", 64 - SHARD_PARTS.bit_length() + 1)
    return found.withColumn("part", part).repartition("shard", "part").sortWithinPartitions("shard", "part", "place").select(
        *(text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars"
          else F.col("row").getField(c).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, and the uses they go to:
    for each its number, shard, place in the shard, and words."""
    use = F.when(F.col("taken") > 0, F.struct("repeat", "shard", "place", "taken"))
    return (mix_sources(read_table(spark, data_dir, "documents")).groupBy("row")
            .agg(*(F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")), F.sum("taken").alias("taken"),
                 F.array_sort(F.collect_list(use)).alias("uses")).drop("row"))

"""Link documents whose word shingles are alike (Jaccard similarity) and group linked documents.

A document's set holds its distinct shingles, with A-Z read as a-z; a
document with fewer words is one shingle.  Linked documents share a token of
their prefixes in any global order of tokens, so candidates must share prefix
tokens in several orders before whole sets are compared.

Two filters come first and keep most documents out of the join.  Of each
document, the tokens with the smallest hashes are counted over the corpus; a
document that has too few of them in common with others has no link.  Equal
sets are joined through one of them.

Null and empty texts have no shingles and link with nothing.  Repeated rows
are linked like other copies and are returned as often as they come in.  Rows
without an id are returned without a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from snapkeep.llm.checkpoints import stage_table
from snapkeep.llm.repeated_passages import flat, lists
from snapkeep.llm.word_hashes import mixed, text_parts, window_hashes, word_hashes
from snapkeep.operators.components import connected_components

FACTS = "docs array<long>, totals array<int>, matches array<int>, sums array<long>"
ORDERS = 2
PIVOTS = 4
SENT_IDS = 4_000_000  # ids that are sent to every executor rather than shuffling texts
BLOCK = 128  # documents on either side of a comparison
SHARED = f"bucket int, owners array<long>, sizes array<int>, tokens array<long>, {FACTS}"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    words, bounds = word_hashes(texts, lower=True)
    hashes = window_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            sets.append(np.unique(hashes[start : end - size + 1]))
        elif end > start:
            sets.append(window_hashes(words[start:end], end - start) ^ np.uint64(end - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def least_overlap(total: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a document shares at least with any document it is linked with."""
    return (percent * total + 99) // 100


def watched(total: np.ndarray, percent: int) -> np.ndarray:
    """Length of the prefix whose matches are counted: longer than needed for one match, so that many are certain."""
    return total - (percent - 15) * total // 100


def batch_tokens(keys: np.ndarray, texts: pa.Array, size: int, percent: int, buckets: int) -> pa.RecordBatch:
    """Prefix tokens of a batch by bucket, each token once, and what the batch itself tells about its documents."""
    sets = shingle_sets(texts, size)
    totals = np.array([len(s) for s in sets], np.int64)
    taken = watched(totals, percent)
    sums = np.array([int(np.sum(mixed(s))) % (1 << 64) for s in sets], np.uint64).view(np.int64)
    tokens = np.concatenate([s[:k] for s, k in zip(sets, taken)] or [np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(keys)), taken)
    _, first, inverse, counts = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
    matches = np.bincount(owner[counts[inverse] > 1], minlength=len(keys))
    # A token that several documents of the batch share asks for no answer.
    owner = np.where(counts > 1, -1, owner[first])
    tokens = tokens[first]
    bucket = (mixed(tokens) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((owner, bucket))
    tokens, owner, bucket = tokens[order], owner[order], bucket[order]
    run = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(owner, prepend=-2) != 0))
    sizes = np.diff(np.append(run, len(tokens)))
    asked = owner[run]
    owners = np.where(asked < 0, 0, keys[asked]) if len(keys) else asked
    per_row = np.searchsorted(bucket[run], np.arange(buckets + 1))
    facts = np.linspace(0, len(keys), buckets + 1).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(buckets), pa.int32()),
            lists(owners, per_row, pa.int64()),
            lists(np.where(asked < 0, -sizes, sizes), per_row, pa.int32()),
            lists(tokens.view(np.int64), np.append(run, len(tokens))[per_row], pa.int64()),
            lists(keys, facts, pa.int64()),
            lists(totals, facts, pa.int32()),
            lists(matches, facts, pa.int32()),
            lists(sums, facts, pa.int64()),
        ],
        ["bucket", "owners", "sizes", "tokens", "docs", "totals", "matches", "sums"],
    )


def bucket_matches(rows: pa.Table, buckets: int) -> pa.Table:
    """How many of a bucket's tokens of each document other batches hold too, with the documents' facts, by their home."""
    owners, sizes, tokens = (flat(rows[c], np.int64) for c in ("owners", "sizes", "tokens"))
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    asks = np.repeat(sizes > 0, np.abs(sizes))
    shared = np.repeat(owners, np.abs(sizes))[asks & (counts[inverse] > 1)] if len(tokens) else owners
    found, matches = np.unique(shared, return_counts=True)
    none = np.zeros(len(found), np.int64)
    docs = np.concatenate([flat(rows["docs"], np.int64), found])
    facts = {
        "totals": (np.concatenate([flat(rows["totals"], np.int64), none]), pa.int32()),
        "matches": (np.concatenate([flat(rows["matches"], np.int64), matches]), pa.int32()),
        "sums": (np.concatenate([flat(rows["sums"], np.int64), none]), pa.int64()),
    }
    home = (mixed(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    homes, first = np.unique(home[order], return_index=True)
    bounds = np.append(first, len(docs))
    columns = {"home": pa.array(homes, pa.int32()), "docs": lists(docs[order], bounds, pa.int64())}
    return pa.table(columns | {name: lists(values[order], bounds, kind) for name, (values, kind) in facts.items()})


def document_facts(rows: pa.Table) -> pa.Table:
    """One row for each document of a home, with its matches of all buckets."""
    docs, totals, matches, sums = (flat(rows[c], np.int64) for c in ("docs", "totals", "matches", "sums"))
    found, own = np.unique(docs, return_inverse=True)
    n_shingles, matched, set_sum = (np.zeros(len(found), np.int64) for _ in range(3))
    np.maximum.at(n_shingles, own, totals)
    np.add.at(matched, own, matches)
    np.bitwise_or.at(set_sum, own, sums)
    return pa.table({"doc_key": found, "n_shingles": n_shingles, "matches": matched, "set_sum": set_sum})


def shingle_facts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_key, n_shingles, matches, set_sum) for (doc_key, text) rows."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(text_parts, batches)):
            yield batch_tokens(part.column(0).to_numpy(zero_copy_only=False), part.column(1), size, percent, buckets)

    parts = docs.mapInArrow(tokens, SHARED).groupBy("bucket")
    parts = parts.applyInArrow(lambda rows: bucket_matches(rows, buckets), f"home int, {FACTS}").groupBy("home")
    return parts.applyInArrow(document_facts, "doc_key long, n_shingles long, matches long, set_sum long")


def ordered(tokens: np.ndarray, order: int) -> np.ndarray:
    """Rank of tokens in one of several unrelated global orders."""
    return mixed(tokens ^ mixed(np.array([order + 1], np.uint64)))


def token_lists(docs: np.ndarray, texts: pa.Array, size: int, buckets: int) -> pa.RecordBatch:
    """All tokens of some documents by bucket, with the size of each document's whole set."""
    sets = shingle_sets(texts, size)
    totals = np.array([len(s) for s in sets], np.int64)
    tokens = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(docs)), totals)
    bucket = (mixed(tokens) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    tokens, owner, bucket = tokens[order], owner[order], bucket[order]
    run = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    per_row = np.searchsorted(bucket[run], np.arange(buckets + 1))
    owners = owner[run]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(buckets), pa.int32()),
            lists(docs[owners], per_row, pa.int64()),
            lists(totals[owners], per_row, pa.int32()),
            lists(np.diff(np.append(run, len(tokens))), per_row, pa.int32()),
            lists(tokens.view(np.int64), np.append(run, len(tokens))[per_row], pa.int64()),
        ],
        ["bucket", "docs", "totals", "sizes", "tokens"],
    )


def shared_tokens(rows: pa.Table, buckets: int) -> pa.Table:
    """Tokens of a bucket that several documents have, with their number of documents, sorted by the documents' home."""
    docs, totals, sizes, tokens = (flat(rows[c], np.int64) for c in ("docs", "totals", "sizes", "tokens"))
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    counts = counts[inverse] if len(tokens) else tokens
    kept = np.flatnonzero(counts > 1)
    owner = np.repeat(np.arange(len(docs)), sizes)[kept]
    home = (mixed(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)[owner]
    order = np.lexsort((owner, home))
    kept, owner, home = kept[order], owner[order], home[order]
    run = np.flatnonzero(np.diff(owner, prepend=-1) != 0)
    homes, first = np.unique(home[run], return_index=True)
    per_row = np.append(first, len(run))
    per_token = np.append(run, len(kept))[per_row]
    return pa.table(
        {
            "home": pa.array(homes, pa.int32()),
            "docs": lists(docs[owner[run]], per_row, pa.int64()),
            "totals": lists(totals[owner[run]], per_row, pa.int32()),
            "sizes": lists(np.diff(np.append(run, len(kept))), per_row, pa.int32()),
            "tokens": lists(tokens[kept], per_token, pa.int64()),
            "counts": lists(counts[kept], per_token, pa.int32()),
        }
    )


def document_sets(rows: pa.Table, percent: int) -> pa.Table:
    """One row for each document of a home that has enough shared tokens for a link."""
    docs, totals, sizes, tokens, counts = (
        flat(rows[c], np.int64) for c in ("docs", "totals", "sizes", "tokens", "counts")
    )
    owner = np.repeat(docs, sizes)
    order = np.argsort(owner, kind="stable")
    tokens, counts = tokens[order], counts[order]
    found, first = np.unique(docs, return_index=True)
    bounds = np.append(np.searchsorted(owner[order], found), len(tokens))
    out = []
    for doc, total, start, end in zip(found, totals[first], bounds, bounds[1:]):
        length = end - start - int(least_overlap(total, percent)) + 1
        if length > 0:
            own = tokens[start:end]
            ranks = [ordered(own.view(np.uint64), k) for k in range(PIVOTS)]
            prefixes = [own[np.lexsort((rank, counts[start:end]))[:length]] for rank in ranks[:ORDERS]]
            out.append((doc, total, own, prefixes, [own[np.argmin(rank)] for rank in ranks]))
    longs = pa.list_(pa.int64())
    kinds = {"doc": pa.int64(), "total": pa.int64(), "tokens": longs, "prefixes": pa.list_(longs), "least": longs}
    columns = zip(*out) if out else [[]] * len(kinds)
    return pa.table({name: pa.array(list(c), kind) for (name, kind), c in zip(kinds.items(), columns)})


def shared_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc, total, tokens, prefixes, least) for (doc, text) rows that can be linked.

    ``tokens`` are the document's shingles that others have too.  ``prefixes``
    has the first tokens in each of several global orders; all orders put
    tokens of few documents first, so a passage that many documents share
    makes no candidates by itself.  Linked documents share a token of their
    prefixes in every order.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(text_parts, batches)):
            yield token_lists(part.column(0).to_numpy(zero_copy_only=False), part.column(1), size, buckets)

    packed = "docs array<long>, totals array<int>, sizes array<int>, tokens array<long>"
    parts = docs.mapInArrow(by_bucket, f"bucket int, {packed}").groupBy("bucket")
    parts = parts.applyInArrow(lambda rows: shared_tokens(rows, buckets), f"home int, {packed}, counts array<int>")
    return parts.groupBy("home").applyInArrow(
        lambda rows: document_sets(rows, percent),
        "doc long, total long, tokens array<long>, prefixes array<array<long>>, least array<long>",
    )


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("total").alias("total_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("total").alias("total_b"), F.col("tokens").alias("tokens_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .filter(100 * both >= percent * (F.col("total_a") + F.col("total_b") - both))
        .select("a", "b")
    )


def with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the component of column ``doc``: its own number where it has no link."""
    groups = connected_components(links).withColumnRenamed("node", "doc")
    return rows.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def pivot_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Each document with the first document that has the same least token, if their sizes allow a link.

    Sizes come along, so that token lists are fetched for likely pairs only.
    """
    least = sets.select("doc", "total", F.posexplode("least").alias("order", "token"))
    first = least.groupBy("order", "token").agg(F.min(F.struct("doc", "total")).alias("first"))
    pairs = least.join(first, ["order", "token"]).filter("doc != first.doc")
    smaller, larger = F.least("total", "first.total"), F.greatest("total", "first.total")
    pairs = pairs.filter(100 * smaller >= percent * larger)
    return pairs.select(F.col("first.doc").alias("a"), F.col("doc").alias("b")).distinct()


def families(sets: DataFrame, groups: DataFrame, order: int) -> DataFrame:
    """(doc, family) of documents that shared prefix tokens tie to documents of other groups."""
    tokens = groups.join(sets, "doc").select("doc", "component", F.explode(F.col("prefixes")[order]).alias("token"))
    spread = tokens.groupBy("token").agg(F.min("doc").alias("a"), F.min("component").alias("c"), F.max("component").alias("d"))
    ties = tokens.join(spread.filter("c != d"), "token").select("a", F.col("doc").alias("b"))
    return connected_components(ties).select(F.col("node").alias("doc"), F.col("component").alias(f"family{order}"))


def block_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the left and the right documents of a block, one for each left document and right group."""
    left = np.array(rows["left"].to_pylist(), bool)
    docs, totals, groups = (rows[c].to_numpy() for c in ("doc", "total", "component"))
    tokens = rows["tokens"].combine_chunks()
    sizes = tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, ids = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    right = np.flatnonzero(~left)
    right_ids = np.concatenate([*[ids[bounds[r] : bounds[r + 1]] for r in right], np.zeros(0, np.int64)])
    right_bounds = np.append(0, np.cumsum(sizes[right]))
    marks, pairs = np.zeros(len(ids) + 1, bool), []
    for one in np.flatnonzero(left):
        own = ids[bounds[one] : bounds[one + 1]]
        marks[own] = True
        both = np.diff(np.append(0, np.cumsum(marks[right_ids]))[right_bounds])
        marks[own] = False
        alike = (100 * both >= percent * (totals[one] + totals[right] - both)) & (groups[right] != groups[one])
        _, first = np.unique(groups[right][alike], return_index=True)
        pairs += [(docs[one], other) for other in docs[right][alike][first]]
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different groups, at least one for each document and group that it is linked with.

    Documents are compared if shared prefix tokens tie them together in every
    order.  Families are compared in blocks of bounded size; documents of the
    largest group of a family are not compared with each other.
    """
    tied = stage_table(families(sets, groups, 0), "families")
    keys = ["family0"]
    for order in range(1, ORDERS):
        tied = tied.join(stage_table(families(sets, groups, order), "families"), "doc")
        keys.append(f"family{order}")
    members = stage_table(tied.join(groups, "doc"), "members")
    sizes = members.groupBy(*keys, "component").count().groupBy(*keys)
    sizes = sizes.agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("main"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sized = sizes.filter(F.col("n") > F.col("main.count")).select(
        *keys, F.col("main.component").alias("main"), blocks(F.col("n")).alias("rights"), blocks(F.col("n") - F.col("main.count")).alias("lefts")
    )
    rows = members.join(sized, keys).join(sets.select("doc", "total", "tokens"), "doc")
    place = F.xxhash64("doc")
    columns = [*keys, "doc", "component", "total", "tokens"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.filter("component != main").select(
        *columns, F.lit(True).alias("left"), F.pmod(place, "lefts").cast("int").alias("i"), every("rights").alias("j")
    )
    right = rows.select(*columns, F.lit(False).alias("left"), every("lefts").alias("i"), F.pmod(place, "rights").cast("int").alias("j"))
    return left.unionByName(right).groupBy(*keys, "i", "j").applyInArrow(lambda rows: block_links(rows, percent), "a long, b long")


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(doc, component) over documents of different texts.

    First, each document is compared with the first document that has the
    same least token, which gathers most near copies with few comparisons.
    Then documents of different groups that may still be linked are compared,
    which makes the result complete.
    """
    links = stage_table(linked(pivot_pairs(sets, percent), sets, percent), "pivot_links")
    groups = stage_table(with_component(sets.select("doc"), links), "groups")
    more = stage_table(links_between_groups(sets, groups, percent), "group_links")
    return with_component(sets.select("doc"), links.unionByName(more))


def similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``."""
    key = F.xxhash64(docs[id_col], docs[text_col])
    keyed = docs.select(docs[id_col].alias("id"), key.alias("doc_key"), docs[text_col].alias("text"))
    facts = shingle_facts(keyed.select("doc_key", "text"), size, percent)
    facts = stage_table(keyed.select("id", "doc_key").join(facts, "doc_key"), "shingle_facts")
    total = F.col("n_shingles")
    least = F.floor((percent * total + 99) / 100) - F.floor((percent - 15) * total / 100)
    # Sets of different sizes are rounded apart, so a link may leave the smaller one a match short, but never without one.
    likely = facts.filter((total > 0) & (F.col("matches") >= F.greatest(least - 1, F.lit(1))))
    same = likely.groupBy("set_sum", "n_shingles").agg(F.min("id").alias("doc"))
    same = stage_table(same, "equal_sets")
    wanted = same.select(F.col("doc").alias("id"))
    # Numbers have a fixed size, so their count bounds what is sent; beyond it, texts are shuffled to the ids.
    if isinstance(wanted.schema["id"].dataType, NumericType) and wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    texts = keyed.join(wanted, "id", "left_semi").select(F.col("id").alias("doc"), "text")
    texts = texts.dropDuplicates(["doc"])
    groups = similar_groups(stage_table(shared_sets(texts, size, percent), "shared_sets"), percent)
    classes = same.join(groups, "doc", "left").select("set_sum", "n_shingles", F.coalesce("component", "doc").alias("found"))
    found = likely.join(classes, ["set_sum", "n_shingles"]).select("doc_key", "found").distinct()
    return facts.join(found, "doc_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("found", "id").alias("component_id")
    )

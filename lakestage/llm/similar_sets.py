"""Documents whose word shingles overlap: an exact n-gram Jaccard join, by prefix filters under several orders.

Under any order of all shingles, alike texts have some of their first ones in common. A first pass orders
shingles by hash, which costs nothing, and keeps the texts that meet enough others so.
For those it is counted how many texts have each shingle. Then shingles are ordered rarest first, in two ways that
break ties differently: what many texts share comes last and brings nobody together. Candidates
share one of their first shingles under both orders, and only they are compared in full.

Candidates of any number are compared in blocks, and each comparison task returns a spanning
forest of its links, never all pairs. Sets that links already connect need not meet again, so a large group of
near copies costs in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.components import components
from lakestage.llm.hashing import mixed, runs, signed, word_hashes
from lakestage.llm.tables import stored

#: Ways to break ties between equally rare shingles; each gives an order that candidates must agree under.
ORDERS = (1, 2)
#: Sets compared in one task at most, and about how many shingles they may have in all.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 23
#: Blocks of a class up to which each meets all others at once.
FEW_BLOCKS = 8
#: Per cent of its shingles that a text sends in the first pass beyond those that find one in common.
SPARE = 15
#: Bits of a shingle that the first pass sends; a chance match only lets a text stay in.
SENT_BITS = 48
#: Texts whose whole shingle sets a task holds at once; a batch of Spark's may have many more.
HELD = 1024
#: Stands in for the texts whose shingle was counted in its own batch.
NOBODY = 0


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has them all as its only shingle.
    """
    for _, octets, offsets in runs(texts):
        words, bounds = word_hashes(octets, offsets)
        joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            joined = mixed(joined + words[i : i + len(joined)] + np.uint64(i + 1))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= width:
                yield np.unique(joined[begin : end - width + 1])
            elif end > begin:
                whole = np.zeros(1, np.uint64)
                for word in words[begin:end]:
                    whole = mixed(whole + word + np.uint64(end - begin + 100))
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def least_shared(n: np.ndarray | int, percent: int):
    """Shingles that a set of ``n`` must share with an alike one at least."""
    return -(-n * percent // 100)


def least_met(n: np.ndarray | int, percent: int):
    """Of the shingles that a set of ``n`` sends, those that every alike set sends too at least, if it has as many."""
    return np.minimum(n * SPARE // 100 + 1, least_shared(n, percent))


def send_shingles(width: int, percent: int, parts: int):
    """For each batch: its sets' sizes, and its sets' first shingles by hash, dealt to ``parts``.

    A shingle that several texts of the batch send is counted here and sent once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = np.unique(batch.column(0).to_numpy(), return_index=True)
            sizes, ids, sent, firsts = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.int64), []
            for i, s in enumerate(shingle_sets(batch.column(1).take(pa.array(rows)), width)):
                sizes[i], sent[i] = len(s), len(s) - least_shared(len(s), percent) + least_met(len(s), percent)
                ids[i] = mixed(s.sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0
                firsts.append(s[: sent[i]] >> np.uint64(64 - SENT_BITS))  # a copy, so that the whole set can go
            tokens = np.concatenate(firsts) if firsts else np.zeros(0, np.uint64)
            owner = np.repeat(np.arange(len(rows)), sent)
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            first = np.ones(len(tokens), bool)
            first[1:] = tokens[1:] != tokens[:-1]
            repeated = ~first
            repeated[:-1] |= ~first[1:]
            here = np.bincount(owner[repeated], minlength=len(rows))
            enough = least_met(least_shared(sizes, percent), percent)
            figures = np.stack([sizes, here, signed(ids), enough]).tobytes()
            yield block_rows([-1 - int(ids.sum()) % parts], [keys], [figures], [b""])

            known = repeated[first]
            tokens, owner = tokens[first], np.where(known, len(rows), owner[first])
            part = tokens % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            dealt = []
            for p in range(parts):
                mine = order[edges[p] : edges[p + 1]]
                if len(mine):
                    present, index = np.unique(owner[mine], return_inverse=True)
                    gaps = np.diff(tokens[mine], prepend=np.uint64(0)).tobytes()
                    named = np.append(keys, NOBODY)[present]
                    width_ = np.uint16 if len(present) < 1 << 16 else np.uint32
                    dealt.append((p, named, pa.compress(gaps, "zstd", asbytes=True), index.astype(width_).tobytes()))
            if dealt:
                yield block_rows(*zip(*dealt))

    return send


BLOCKS = "part int, keys array<long>, data binary, owners binary"


def block_rows(parts, keys, data, owners) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(parts, pa.int32()), pa.array(keys, pa.list_(pa.int64())), pa.array(data, pa.binary()), pa.array(owners, pa.binary())],
        ["part", "keys", "data", "owners"],
    )


MET = "key long, n long, here long, set_id long, enough long, elsewhere long"


def count_elsewhere(part: pa.Table) -> pa.Table:
    """For the blocks of one part: how many of each text's shingles other texts have too; sizes pass through."""
    if part["part"][0].as_py() < 0:
        figures = np.concatenate([np.frombuffer(d.as_py(), np.int64).reshape(4, -1) for d in part["data"]], axis=1)
        keys = pa.concat_arrays([k.values for k in part["keys"]])
        return pa.table([keys, *map(pa.array, figures), pa.nulls(len(keys), pa.int64())], names=["key", "n", "here", "set_id", "enough", "elsewhere"])
    tokens, keys = [], []
    for row in part.to_pylist():
        owners = np.frombuffer(row["owners"], np.uint16 if len(row["keys"]) < 1 << 16 else np.uint32)
        gaps = pa.decompress(row["data"], 8 * len(owners), "zstd", asbytes=True)
        tokens.append(np.cumsum(np.frombuffer(gaps, np.uint64)))
        keys.append(np.array(row["keys"], np.int64)[owners])
    tokens, keys = np.concatenate(tokens), np.concatenate(keys)
    order = np.lexsort((keys, tokens))
    tokens, keys = tokens[order], keys[order]
    begins = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    ends = np.append(begins[1:], len(tokens))
    shared = np.repeat(keys[begins] != keys[ends - 1], ends - begins)
    keys, counts = np.unique(keys[shared], return_counts=True)
    keys, counts = keys[keys != NOBODY], counts[keys != NOBODY]
    nothing = pa.nulls(len(keys), pa.int64())
    return pa.table([pa.array(keys), *[nothing] * 4, pa.array(counts)], names=["key", "n", "here", "set_id", "enough", "elsewhere"])


def common_tokens(lists: list[np.ndarray]) -> np.ndarray:
    """How many tokens every two of ``lists`` have in common."""
    tokens = np.concatenate(lists)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[token] > 1
    token, owner = np.unique(token[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common, width = np.zeros((len(lists), len(lists)), np.int64), 8192
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [start, start + width])
        has = np.zeros((len(lists), width), np.float32)
        has[owner[a:b], token[a:b] - start] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def find_links(sizes: np.ndarray, sets: list[np.ndarray], firsts: list[list[np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among sets with these sizes, given the shingles they share with any other.

    Candidates are pairs that have one of their first shingles in common under every order; ``firsts`` lists
    those of all sets for each order. Sets without a candidate are not compared.
    """
    candidates = np.logical_and.reduce([common_tokens(first) > 0 for first in firsts])
    np.fill_diagonal(candidates, False)
    rows = np.flatnonzero(candidates.any(axis=1))
    if not len(rows):
        return []
    common, sizes = common_tokens([sets[i] for i in rows]), sizes[rows]
    linked = candidates[np.ix_(rows, rows)] & (100 * common >= percent * (sizes[:, None] + sizes - common))
    forest, unseen = [], np.ones(len(rows), bool)
    for root in range(len(rows)):
        if unseen[root]:
            unseen[root], queue = False, [root]
            while queue:
                at = queue.pop()
                found = np.flatnonzero(linked[at] & unseen)
                unseen[found] = False
                forest += [(int(rows[at]), int(rows[x])) for x in found]
                queue += found.tolist()
    return forest


def compare_classes(percent: int):
    """Links within runs of rows that share a class; the rows come sorted by class."""

    def links(ids: list[int], sets: list[tuple]) -> pa.RecordBatch:
        unique = dict(zip(ids, sets))
        ids, (sizes, rest, *firsts) = list(unique), [list(column) for column in zip(*unique.values())]
        shared = [np.append(a, b) for a, b in zip(firsts[0], rest)]
        forest = find_links(np.array(sizes, np.int64), shared, firsts, percent) if len(ids) > 1 else []
        return pa.record_batch(
            [pa.array([ids[x] for x, _ in forest], pa.int64()), pa.array([ids[y] for _, y in forest], pa.int64())], ["a", "b"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in batches:
            for label, set_id, n, *lists in zip(*batch.columns):
                label, set_id = label.as_py(), set_id.as_py()
                if label != current:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    current, ids, sets = label, [], []
                ids.append(set_id)
                sets.append((n.as_py(), *(x.values.to_numpy() for x in lists)))
        if len(ids) > 1:
            yield links(ids, sets)

    return compare


def likely_sets(rows: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """``text_id, doc_id, n, shingles`` of the ``rows`` whose hash ``pair`` may be among those of ``chosen``; only few others stay.

    A map of 2**26 bits goes to every task, whatever the size of ``chosen``, so that a join need not shuffle all texts.
    """
    bit = F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(pair, 38) & 63 as int)))").alias("bits")
    found = chosen.groupBy(F.shiftrightunsigned("pair", 44).alias("word")).agg(bit).toArrow()  # 2**20 rows at most
    bits = np.zeros(1 << 20, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = batch["pair"].to_numpy().view(np.uint64)
            known = bits[pair >> np.uint64(44)] >> (pair >> np.uint64(38) & np.uint64(63)) & np.uint64(1)
            likely = batch.filter(pa.array(known == 1))
            for start in range(0, likely.num_rows, HELD):
                some = likely.slice(start, HELD)
                shingles = [signed(x) for x in shingle_sets(some["text"], width)]
                sizes = pa.array([len(x) for x in shingles], pa.int64())
                columns = [some["text_id"], some["doc_id"], sizes, pa.array(shingles, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["text_id", "doc_id", "n", "shingles"])

    return rows.mapInArrow(keep, "text_id long, doc_id long, n long, shingles array<long>")


def shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, n``, and the shingles of a set that others have too.

    ``first_1`` and ``first_2`` hold its first ones under each order, rarest first, enough to meet every alike set;
    ``rest`` those that follow ``first_1``. Shingles of one set alone come before them all and meet nobody. Sets that have too many
    of those are left out.
    """
    tokens = sets.select("set_id", "n", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")
    # Two lists of numbers take half the room of one of structs; both are in the order of the rows.
    lists = [F.collect_list("texts").alias("counts"), F.collect_list("token").alias("tokens")]
    known = tokens.join(shared, "token").groupBy("set_id", "n").agg(*lists)
    length = F.size("tokens") - F.ceil(F.col("n") * percent / 100).cast("int") + 1

    def ordered(seed: int) -> F.Column:
        ranked = F.zip_with("counts", "tokens", lambda n, token: F.struct(n, F.xxhash64(token, F.lit(seed)), token.alias("token")))
        return F.transform(F.array_sort(ranked), lambda x: x["token"])

    orders = [ordered(seed).alias(f"order_{seed}") for seed in ORDERS]
    firsts = [F.slice(f"order_{seed}", 1, F.col("length")).alias(f"first_{seed}") for seed in ORDERS]
    rest = F.slice(f"order_{ORDERS[0]}", F.col("length") + 1, F.size(f"order_{ORDERS[0]}")).alias("rest")
    return known.where(length > 0).select("set_id", "n", length.alias("length"), *orders).select("set_id", "n", *firsts, rest)


def candidate_classes(firsts: DataFrame, group: str = "set_id") -> DataFrame:
    """``set_id, label`` of the sets that share one of their first shingles with a set of another ``group`` under every order.

    Candidates always have one label. It brings them into the same tasks; it does not make all that have it candidates.
    """
    labels = firsts.select("set_id", F.lit(0).cast("long").alias("label"))
    for seed in ORDERS:
        rows = firsts.join(labels, "set_id").select("set_id", F.col(group).alias("group"), F.explode(f"first_{seed}").alias("token"), "label")
        figures = F.min("set_id").alias("hub"), F.min("group").alias("least"), F.max("group").alias("most")
        hubs = rows.groupBy("label", "token").agg(*figures).where("least < most")
        shares = rows.join(hubs, ["label", "token"]).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
        labels = components(shares).select(F.col("node").alias("set_id"), F.col("root").alias("label"))
    return labels


def blocks_for(chosen: F.Column) -> F.Column:
    """Blocks that the ``chosen`` rows of a class fill, two of which fit into one task."""
    shingles = F.sum(F.when(chosen, F.col("n")))
    return F.greatest(F.ceil(F.count_if(chosen) / (BLOCK // 2)), F.ceil(shingles / (BLOCK_SHINGLES // 2))).cast("int")


def block_of(blocks: str) -> F.Column:
    return F.pmod(F.xxhash64("set_id"), F.col(blocks)).cast("int")


def compare_blocks(shared: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` found where the block ``own`` of a set in ``placed`` meets each of the blocks ``others`` of its class."""
    task = F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other"))
    tasks = placed.select("set_id", "label", "own", F.explode("others").alias("other")).select("set_id", task.alias("task"))
    tasks = stored(tasks, "tasks")  # Spark then knows its size, and whether shingles must be shuffled to meet it
    grouped = tasks.join(shared, "set_id").select("task", "set_id", "n", "rest", *[f"first_{seed}" for seed in ORDERS])
    return grouped.repartition("task").sortWithinPartitions("task").mapInArrow(compare_classes(percent), "a long, b long")


def linked_sets(shared: DataFrame, percent: int) -> DataFrame:
    """``node, root`` of all sets that links connect.

    In a class of many blocks each first meets its own sets and one other block, which connects most near copies.
    Only sets that may still link with another group meet again, and those of a class's largest group not each other.
    """
    labels = candidate_classes(shared).join(shared.select("set_id", "n"), "set_id")
    sizes = labels.groupBy("label").agg(blocks_for(F.lit(True)).alias("blocks"))
    placed = stored(labels.join(sizes, "label").withColumn("own", block_of("blocks")), "placed")
    last = F.col("blocks") - 1
    every = F.array_remove(F.sequence(F.lit(0), last), F.col("own"))
    alone, all_meet = F.col("blocks") == 1, (F.col("blocks") <= FEW_BLOCKS) | (F.col("own") == 0)
    first_met = F.when(~alone & all_meet, every).otherwise(F.array(F.lit(0)))
    roots = components(compare_blocks(shared, placed.withColumn("others", first_met), percent))
    large = placed.where(F.col("blocks") > FEW_BLOCKS)
    if large.isEmpty():
        return roots

    group = F.coalesce("root", "set_id").alias("group")
    groups = stored(large.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "n", group), "groups")
    apart = candidate_classes(shared.join(groups.select("set_id", "group"), "set_id"), "group").join(groups, "set_id")
    counts = apart.groupBy("label", "group").agg(F.count("*").alias("sets"))
    largest = counts.groupBy("label").agg(F.max(F.struct("sets", "group"))["group"].alias("largest"))
    apart = apart.join(largest, "label").withColumn("loose", F.col("group") != F.col("largest"))
    sizes = apart.groupBy("label").agg(blocks_for(F.col("loose")).alias("loose_blocks"), blocks_for(~F.col("loose")).alias("blocks"))
    own = F.when(F.col("loose"), block_of("loose_blocks")).otherwise(F.col("loose_blocks") + block_of("blocks"))
    end = F.col("loose_blocks") + F.when(F.col("loose"), F.col("blocks")).otherwise(0)
    others = F.array_remove(F.sequence(F.lit(0), end - 1), F.col("own"))
    again = compare_blocks(shared, apart.join(sizes, "label").withColumn("own", own).withColumn("others", others), percent)
    return components(again.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def link_documents(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """Group ``docs(doc_id, text)`` by links between texts whose shingle sets overlap.

    Two documents link when their common ``width``-word shingles are at least ``percent`` per cent
    of all their shingles; A-Z count as a-z. Returns ``doc_id, text_id, n_shingles, component_id, root``,
    one row for each input row; ``component_id`` is the smallest ``doc_id`` reachable by links and
    ``root`` the same for all texts that links connect, ids aside.
    A text without words, or null, has no shingles and links with nothing. Documents without an
    id get the component of the others, or null. ``text_id`` is the text's 64-bit hash.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text"))
    parts = max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = given.select("text_id", "text").mapInArrow(send_shingles(width, percent, parts), BLOCKS)
    met = blocks.groupBy("part").applyInArrow(count_elsewhere, MET)
    figures = [F.max(c).alias(c) for c in ("n", "here", "set_id", "enough")]
    texts = stored(met.groupBy("key").agg(*figures, F.coalesce(F.sum("elsewhere"), F.lit(0)).alias("elsewhere")), "texts")

    alive = texts.where((F.col("n") > 0) & (F.col("here") + F.col("elsewhere") >= F.col("enough")))
    chosen = alive.groupBy("set_id").agg(F.min("key").alias("text_id"))
    one = given.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    pair = F.xxhash64("text_id", "doc_id").alias("pair")
    chosen = stored(chosen.join(one, "text_id").select("set_id", "text_id", "doc_id", pair), "chosen")

    likely = likely_sets(given.select("text_id", "doc_id", "text", pair), chosen, width)
    same = (likely["text_id"] == chosen["text_id"]) & likely["doc_id"].eqNullSafe(chosen["doc_id"])
    sets = stored(likely.join(chosen, same).select("set_id", "n", "shingles"), "sets")

    shared = stored(shared_shingles(sets, percent), "shared-shingles")
    roots = linked_sets(shared, percent)
    linked = texts.join(roots, texts["set_id"] == roots["node"], "left").select(
        F.col("key").alias("text_id"), F.col("n").alias("n_shingles"), F.coalesce("root", "set_id").alias("root")
    )
    members = given.select("doc_id", "text_id").join(linked, "text_id")
    least = members.groupBy("root").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return members.join(least, "root").select("doc_id", "text_id", "n_shingles", own.alias("component_id"), "root")


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document left of each group that links connect: that with the smallest id.

    Documents without words all stay. Of rows with equal id and text one stays.
    """
    name = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).alias("name")
    links = link_documents(docs, percent, width).where("n_shingles > 0")
    chosen = links.groupBy("root").agg(F.min(F.struct("doc_id", "text_id")).alias("chosen")).select("chosen.*").select(name, "text_id")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = docs.select(F.struct("*").alias("document"), name, F.xxhash64(text).alias("text_id"), text.rlike(r"[^\x20\x09-\x0D]").alias("has_words"))
    # Equal keys without nulls, so that documents are shuffled once for both steps.
    kept = given.where("has_words").join(chosen, ["name", "text_id"]).dropDuplicates(["name", "text_id"]).select("document.*")
    return kept.unionByName(given.where("not has_words").select("document.*"))

"""What each document filter removes, alone and after others, for every order of applying them.

A document's failed filters become a truth table: a 32-bit word with one bit
for each of the 32 subsets of up to five filters, set where the document
survives that subset.  Adding up the words bit by bit gives the survivors of
every subset, and with them every figure of every order.  The words are added
with carry-save adders: three words of one weight become one of that weight
and one of twice the weight, so millions of words need few steps.

Filters look at one text at a time, but for one that drops repeated texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows, table_of
from dwellkit.session import cut_lineage

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Parts whose words one task holds before it passes their counts on.
HELD_PARTS = 1000


class Text:
    """What the filters ask of a text; words are runs of bytes other than space and controls 9 to 13."""

    def __init__(self, text: str | None):
        self.chars, self.data = len(text or ""), (text or "").encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    def count(self, letters: bytes) -> int:
        """How often ASCII letters occur."""
        return len(self.data) - len(self.data.translate(None, letters))


Rule = Callable[[Text], bool]

#: The production filters by name; each tells whether a text fails.
RULES: dict[str, Rule] = {
    "A": lambda t: len(t.words) < 100,
    "B": lambda t: 100 * len(set(t.words)) < 80 * len(t.words),
    "C": lambda t: 100 * t.count(CAPITALS) > 10 * t.chars,
    "D": lambda t: t.count(SYMBOLS) > 0,
}


def truth_tables(filters: int) -> np.ndarray:
    """For each set of failed filters, the word whose bit ``s`` tells whether subset ``s`` keeps it."""
    sets = np.arange(1 << filters)
    keeps = (sets[:, None] & sets[None, :]) == 0
    return (keeps << sets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            half = a ^ b
            carried.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, rest])
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carried or [words[:0]]), 2 * weight
    return counts


def failures(docs: DataFrame, rules: dict[str, Rule], part: str) -> DataFrame:
    """Rows ``doc_id, part, fails, repeats``: failed rules as bits, and whether the text came before.

    A text repeats when a smaller ``doc_id`` has the same one; a row without
    ``doc_id`` counts as larger than all others.
    """
    tests = list(rules.values())

    def check(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, value in rows:
            seen = Text(text)
            yield (doc_id, value or "", sum(test(seen) << i for i, test in enumerate(tests)),
                   blake2b(seen.data, digest_size=16).digest())

    checked = cut_lineage(map_rows(docs.select("doc_id", "text", F.col(part).cast("string")),
                                   "doc_id bigint, part string, fails int, digest binary", check))
    # One row for each text, and a join that also deals by document: many copies don't meet in a task.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("first"))
    same = (F.col("f.digest") == F.col("c.digest")) & F.col("first").eqNullSafe(F.col("doc_id"))
    return (checked.alias("c").join(first.alias("f"), same, "left")
            .select("doc_id", "part", "fails", F.col("f.digest").isNull().alias("repeats")))


def survivors(marked: DataFrame, filters: int) -> DataFrame:
    """Rows ``part, kept, good, toxic``: for each subset of filters, how many documents survive it.

    ``marked`` has ``part, fails, good, toxic``.  Arrays are indexed by the
    subset's bits, from the empty subset at the start.
    """
    tables, ddl = truth_tables(filters), "part string, label int, subset int, n bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((3, 32), np.int64))

        def flushed() -> list[pa.RecordBatch]:
            found = [(part, label, s, int(counts[label, s])) for part, counts in totals.items()
                     for label in range(3) for s in range(1 << filters)]
            totals.clear()
            return table_of(found, ddl).to_batches()

        for batch in batches:
            parts = batch["part"].dictionary_encode()
            codes, words = parts.indices.to_numpy(), tables[batch["fails"].to_numpy()]
            labelled = [np.ones(len(batch), bool),
                        *(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            for code, part in enumerate(parts.dictionary.to_pylist()):
                own = codes == code
                totals[part] += [bit_counts(words[own & chosen]) for chosen in labelled]
            if len(totals) > HELD_PARTS:
                yield from flushed()
        yield from flushed()

    counts = (marked.select("part", "fails", "good", "toxic").mapInArrow(count, ddl)
              .groupBy("part", "label", "subset").agg(F.sum("n").alias("n")))

    def of_label(label: int) -> F.Column:
        pairs = F.collect_list(F.when(F.col("label") == label, F.struct("subset", "n")))
        return F.transform(F.array_sort(pairs), lambda pair: pair["n"])

    return counts.groupBy("part").agg(of_label(0).alias("kept"), of_label(1).alias("good"),
                                      of_label(2).alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame, rules: dict[str, Rule] = RULES,
          copies: str = "E", part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters and step: what the step's filter removes.

    ``rules`` are up to four filters with one-letter names; ``copies`` names
    the filter of repeated texts.  ``part`` is the column to report by.
    ``labels`` marks documents by ``quality`` and ``toxic``, each 0 or 1.
    Columns: ``part, filter_order, step``; ``kept`` after the step;
    ``removed`` by it; ``redundant``, which fail the filter but went earlier;
    ``unique_fails``, which fail no other filter; ``good_lost`` and
    ``toxic_lost`` among those removed; ``shapley``, the filter's removals
    summed over all orders.

    Null texts are empty, a null part is the empty string, and an empty table
    gives no rows.  Documents without a label are neither good nor toxic; of
    repeated labels any 1 counts.  Repeated rows with one ``doc_id`` are not
    copies of each other.  Other columns are ignored.
    """
    names = "".join(rules) + copies
    if len(set(names)) != len(rules) + 1 or len(names) > 5:
        raise ValueError("the audit takes up to four rules with one-letter names, besides that of copies")
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"),
                                         (F.max("toxic") == 1).alias("toxic"))
    marked = failures(docs, rules, part).join(marks, "doc_id", "left").select(
        "part", (F.col("fails") + F.col("repeats").cast("int") * (1 << len(rules))).alias("fails"),
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, before, 1 << names.index(name)))
            before |= steps[-1][-1]
    steps = F.broadcast(docs.sparkSession.createDataFrame(  # 600 rows at most
        steps, "filter_order string, step int, before int, own int"))
    everything = (1 << len(names)) - 1

    def lost(counts: str) -> F.Column:
        return F.get(counts, F.col("before")) - F.get(counts, F.col("before") + F.col("own"))

    each = survivors(marked, len(names)).select("*", F.explode(F.sequence(
        F.lit(1), F.lit(len(names)))).alias("step")).join(steps, "step")
    alone = F.get("kept", F.lit(0)) - F.get("kept", F.col("own"))
    found = each.select(
        "part", "filter_order", "step", "own",
        F.get("kept", F.col("before") + F.col("own")).alias("kept"), lost("kept").alias("removed"),
        (alone - lost("kept")).alias("redundant"),
        (F.get("kept", everything - F.col("own")) - F.get("kept", F.lit(everything))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"))
    filters = Window.partitionBy("part", "own")  # one row for each order
    return found.withColumn("shapley", F.sum("removed").over(filters)).drop("own")


#: The same audit with the production filters, document by document.
FILTER_AUDIT_SQL = r"""
with texts as (
  select doc_id, coalesce(lang, '') part, coalesce(text, '') t,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') words
  from documents
), failed as (
  select doc_id, part,
         case when len(words) < 100 then 'A' else '' end
         || case when 100 * len(list_distinct(words)) < 80 * len(words) then 'B' else '' end
         || case when 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t)
                 then 'C' else '' end
         || case when regexp_matches(t, '[#$%&*|]') then 'D' else '' end
         || case when doc_id > min(doc_id) over (partition by t) then 'E' else '' end fails
  from texts
), counted as (
  select part, fails, count(*) n, count(*) filter (quality = 1) good, count(*) filter (toxic = 1) toxic
  from failed left join labels using (doc_id) group by all
), letters(l) as (
  values ('A'), ('B'), ('C'), ('D'), ('E')
), orders as (
  select a.l || b.l || c.l || d.l || e.l filter_order
  from letters a, letters b, letters c, letters d, letters e
  where len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps as (
  select filter_order, step::int step, filter_order[step] own, filter_order[:step - 1] earlier
  from orders, range(1, 6) r(step)
), cases as (
  select part, filter_order, step, own, fails, n, good, toxic, contains(fails, own) hit,
         translate(fails, earlier, '') = fails reached
  from counted, steps
), summed as (
  select part, filter_order, step, own,
         coalesce(sum(n) filter (reached and not hit), 0)::bigint kept,
         coalesce(sum(n) filter (reached and hit), 0)::bigint removed,
         coalesce(sum(n) filter (hit and not reached), 0)::bigint redundant,
         coalesce(sum(n) filter (fails = own), 0)::bigint unique_fails,
         coalesce(sum(good) filter (reached and hit), 0)::bigint good_lost,
         coalesce(sum(toxic) filter (reached and hit), 0)::bigint toxic_lost
  from cases group by all
)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) over (partition by part, own)::bigint shapley
from summed
"""

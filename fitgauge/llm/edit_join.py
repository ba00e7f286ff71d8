"""All pairs of strings within a few edits, by segment partitioning, in built-in expressions.

A string is indexed under ``max_edits + 1`` segments, of which the edits leave at least one whole.
A string as long or longer probes the indexes of the lengths in reach with the few substrings at
which that segment can lie (Li et al., "Pass-Join", 2011). Neighbouring lengths share an index,
and the later segments are measured from the end, so most strings probe one index only.

Strings that crowd a bucket are not paired up. They lose the segment and the ends that they all
share, which changes no distance, and what is left of them is partitioned again.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.llm.edit_distance import (
    PARITY_BITS_PER_EDIT,
    bounded_edit_distance,
    bigram_parity,
    common_affix_lengths,
    strip_common_affixes,
)
from fitgauge.sources.scratch import Scratch

MAX_BUCKET_SIZE = 2048
INITIAL_CANDIDATES = 16

# From each of these lengths on, so many neighbouring lengths share an index.
LENGTHS_PER_INDEX = {128: 16, 64: 8, 32: 4, 16: 2}


def with_probes(strings: DataFrame, max_edits: int, scope: str = "0") -> DataFrame:
    """Add ``probes``, the buckets that ``text`` probes; the first ``max_edits + 1`` index it."""
    return _with_segments(strings, max_edits, "probes", _bucket_sql_template(scope))


def find_candidate_ids(
    probed: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """The ``id`` of the rows of ``with_probes`` that meet another in a bucket, with no pairing."""
    segments = F.explode(F.slice("probes", 1, max_edits + 1)).alias("bucket")
    sole = F.when(F.min("id") == F.max("id"), F.min("id")).alias("sole")
    index = scratch.store(probed.select("id", segments).groupBy("bucket").agg(sole))
    probes = probed.select("id", F.explode("probes").alias("bucket"))
    met = probes.join(index, "bucket").where("not id <=> sole")
    return met.select(F.explode(F.array("id", "sole")).alias("id")).dropna().distinct()


def find_similar_pairs(
    strings: DataFrame,
    max_edits: int,
    scratch: Scratch,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """``earlier``, ``later`` and ``distance`` for each pair of ``id`` whose ``text`` is in reach.

    ``strings`` is a stored table of distinct texts. A probe is held against at most ``max_bucket``
    strings, unless all of them match it; the limit changes no result.
    """
    entries = _build_bounded_buckets(strings, max_edits, max_bucket, scratch)
    pairs = _generate_candidate_pairs(
        entries.withColumn("wanted", F.lit(True)), max_edits
    )
    return _verify_pairs(scratch.store(pairs.distinct()), strings, max_edits)


def find_near_duplicate_ids(
    strings: DataFrame,
    max_edits: int,
    scratch: Scratch,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Each distinct ``later`` of the ``similar_pairs``, found without listing the pairs.

    One partner is enough, so a few likely ones are verified first, and the others only where all
    of those fail. A family of numbered lines, each close to thousands, costs a few pairs for each.
    """
    entries = _build_bounded_buckets(strings, max_edits, max_bucket, scratch)
    pairs = _generate_candidate_pairs(
        entries.withColumn("wanted", F.lit(True)), max_edits
    )
    lots = pairs.groupBy(
        "later", F.pmod(F.hash("earlier"), F.lit(INITIAL_CANDIDATES)).alias("lot")
    )
    likely = scratch.store(lots.agg(F.min_by("earlier", "unlikeness").alias("earlier")))
    found = scratch.store(
        _verify_pairs(likely, strings, max_edits).select("later").distinct()
    )
    undecided = entries.join(found, F.expr("id = later"), "left")
    pairs = _generate_candidate_pairs(
        undecided.withColumn("wanted", F.isnull("later")), max_edits
    )
    more = _verify_pairs(scratch.store(pairs.distinct()), strings, max_edits)
    return found.union(more.select("later").distinct())


def _generate_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pairs that share a bucket and pass the tests of length and parity, if the later is wanted."""
    probe = entries.alias("probe")
    index = entries.where("indexed").alias("index")
    unlikeness = "bit_count(probe.parity ^ index.parity)"
    plausible = probe.join(index, "bucket").where(
        f"""{unlikeness} <= {PARITY_BITS_PER_EDIT * max_edits}
        and probe.size - index.size between int(probe.id <= index.id) and {max_edits}
        and if(probe.id > index.id, probe.wanted, index.wanted)"""
    )
    return plausible.selectExpr(
        "least(probe.id, index.id) as earlier",
        "greatest(probe.id, index.id) as later",
        f"{unlikeness} as unlikeness",
    )


def _verify_pairs(pairs: DataFrame, strings: DataFrame, max_edits: int) -> DataFrame:
    for side in ("earlier", "later"):
        pairs = pairs.join(
            strings.selectExpr(f"id as {side}", f"text as {side}_text"), side
        )
    distance = bounded_edit_distance(
        F.col("earlier_text"), F.col("later_text"), max_edits
    )
    within_reach = F.filter(F.array(distance), lambda edits: edits <= max_edits)
    return pairs.select("earlier", "later", F.explode(within_reach).alias("distance"))


def _build_bounded_buckets(
    strings: DataFrame, max_edits: int, max_bucket: int, scratch: Scratch
) -> DataFrame:
    """Every probe of every string, in buckets that are split until they are small."""
    cut = f"named_struct('bucket', {_bucket_sql_template('bucket')}, 'start', {{start}}, 'width', {{width}})"
    whole = strings.select(
        "id",
        F.length("text").alias("size"),
        bigram_parity(F.col("text")).alias("parity"),
        F.lit(0).alias("bucket"),
        F.lit(True).alias("indexed"),
        "text",
    )
    rest, settled = scratch.store(whole), []
    while True:
        cuts = _with_segments(rest, max_edits, "cuts", cut).select(
            "*", F.posexplode("cuts")
        )
        entries = cuts.selectExpr(
            "id",
            "size",
            "parity",
            "col.bucket",
            f"indexed and pos <= {max_edits} as indexed",
            "overlay(text placing '' from col.start + 1 for col.width) as text",
            "col.width",
        )
        sizes = entries.where("indexed and width > 0").groupBy("bucket").count()
        crowded = scratch.store(sizes.where(F.col("count") > max_bucket))
        settled.append(
            entries.join(crowded, "bucket", "left_anti").drop("text", "width")
        )
        if crowded.isEmpty():
            return scratch.store(reduce(DataFrame.unionByName, settled))
        members = scratch.store(
            entries.join(crowded, "bucket", "left_semi").drop("width")
        )
        ends = scratch.store(
            members.groupBy("bucket").agg(_group_affix_lengths().alias("ends"))
        )
        shorter = strip_common_affixes(F.col("text"), F.col("ends"))
        rest = scratch.store(
            members.join(ends, "bucket").withColumn("text", shorter).drop("ends")
        )


def _group_affix_lengths() -> Column:
    """What the least and the greatest of some texts share at an end, all of them do."""
    forwards, backwards = (
        (F.min(text), F.max(text)) for text in ("text", F.reverse("text"))
    )
    return common_affix_lengths(forwards, backwards, F.min(F.length("text")))


def _bucket_sql_template(scope: str) -> str:
    return f"xxhash64({scope}, {{index}}, {{segment}}, substr(text, {{start}} + 1, {{width}}))"


def _with_segments(
    strings: DataFrame, max_edits: int, name: str, element: str
) -> DataFrame:
    """Add an array with one ``element``, a template of SQL, for each probe of ``text``."""
    indexes = {
        f"_index{cut}": _length_bucket_start(f"_size - {cut}")
        for cut in range(max_edits + 1)
    }
    lists = []
    for cut, index in enumerate(indexes):
        width = f"int({index} div {max_edits + 1})"
        probes = (
            element.format(index=index, segment=segment, start=start, width=width)
            for segment, start in _probe_starts(width, max_edits)
        )
        is_new = f"{index} between 0 and _index{cut - 1} - 1" if cut else "true"
        lists.append(f"if({is_new}, array({', '.join(probes)}), array())")
    sized = strings.withColumn("_size", F.length("text")).withColumns(indexes)
    return sized.select(
        *strings.columns, F.expr(f"concat({', '.join(lists)})").alias(name)
    )


def _length_bucket_start(length: str) -> Column:
    """The least length that shares an index with ``length``."""
    steps = (
        f"when {length} >= {least} then {n}" for least, n in LENGTHS_PER_INDEX.items()
    )
    return F.expr(f"{length} - ({length}) % case {' '.join(steps)} else 1 end")


def _probe_starts(width: str, max_edits: int) -> list[tuple[int, str]]:
    """Each segment with a place where it can start; the unshifted ones come first.

    Some whole segment has no more edits before it than there are segments, and likewise after it.
    """
    found = []
    for segment in range(max_edits + 1):
        after = max_edits - segment
        start = (
            f"{segment} * {width}"
            if segment <= after
            else f"_size - {after + 1} * {width}"
        )
        reach = min(segment, after)
        found += [
            (abs(by), segment, f"{start} + {by}") for by in range(-reach, reach + 1)
        ]
    return [(segment, start) for _, segment, start in sorted(found)]

"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

A name of n characters has 2n + 1 edit *positions*: its characters and the gaps around them. If a
probe is within k edits of a name, then masking k windows of positions leaves the same text in
both. Each choice of windows defines a *block*, and names are only compared within a block.

The windows start wide, so a name of any length falls into only a few dozen blocks. An oversized
block, such as one of URLs that differ only in a number, is subdivided by narrowing its windows
instead of being compared. Once each window is a single position, all names in the block are known
to be within the edit limit, and the best-ranked one can represent the rest.
"""

from functools import reduce

from pyspark.sql import DataFrame

from batchwright.operators.components import label_groups
from batchwright.operators.filters import filter_without_pushdown
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.operators.partitions import repartition_if_small
from batchwright.sources.scratch import Scratch, materialize

_PIECES_PER_SPLIT = 6

# Spark's levenshtein is quadratic in string length, so it is only used up to this length.
_SHORT_TEXT = 100


def find_nearest_names(
    probes_df: DataFrame, names_df: DataFrame, max_edits: int, max_block_rows: int = 200
) -> DataFrame:
    """Match each probe (scope, text) to the nearest name (scope, text, rank) within 1 or 2 edits.

    Returns the columns scope, probe, distance, rank and name, with ties broken by lowest rank.
    Probes with an exact match or no name within ``max_edits`` are omitted. ``max_block_rows`` is
    the size above which a block is split, and only affects performance.
    """
    unmatched_df = probes_df.join(names_df, ["scope", "text"], "left_anti")
    with Scratch(probes_df.sparkSession, "blocks") as scratch:
        pairs_df = _find_near_pairs(
            scratch.store(unmatched_df), names_df, max_edits, max_block_rows, scratch
        )
        best_df = aggregate(
            pairs_df, ["scope", "probe"], best="min(struct(distance, rank, name))"
        )
        return materialize(best_df.selectExpr("scope", "probe", "best.*"))


def group_near_names(
    df: DataFrame, name_column: str, preference: str, max_block_rows: int = 200
) -> DataFrame:
    """Cluster unique names connected by chains of single edits, using ``label_groups``."""
    names_df = df.selectExpr("0 AS scope", f"{name_column} AS text", "0 AS rank")
    with Scratch(df.sparkSession, "blocks") as scratch:
        edges_df = _find_near_pairs(
            names_df, names_df, 1, max_block_rows, scratch
        ).selectExpr("probe", "name")
        return label_groups(df, name_column, edges_df, preference)


def _find_near_pairs(
    probes_df: DataFrame,
    names_df: DataFrame,
    max_edits: int,
    max_block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Find unequal pairs within ``max_edits``, omitting some covered by a better name near both.

    Blocking decides which are omitted, without affecting nearest names or connected components.
    """
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    windows = range(max_edits)
    pending_df = _whole_name_windows(probes_df, names_df, windows)
    candidate_dfs = []
    while True:
        entries_df = _split_windows(repartition_if_small(pending_df), windows)
        blocks = store_sized(_find_shared_blocks(entries_df, max_block_rows), scratch)
        entries_df = scratch.store(
            join_dimension(entries_df, blocks, ["block"], "inner")
        )
        candidate_dfs.append(
            _generate_candidate_pairs(entries_df.filter("NOT is_crowded OR width = 1"))
        )
        if blocks.rows.filter("is_crowded AND can_narrow").isEmpty():
            break
        pending_df = entries_df.filter("is_crowded AND width > 1").selectExpr(
            *pending_df.columns
        )
    scored_df = _with_distance(reduce(DataFrame.union, candidate_dfs), max_edits)
    return filter_without_pushdown(scored_df, f"distance BETWEEN 1 AND {max_edits}")


def _whole_name_windows(
    probes_df: DataFrame, names_df: DataFrame, windows: range
) -> DataFrame:
    """Union the probes and names, with initial windows that mask the entire text.

    A window's ``shift`` is the change in probe length caused by its edit: -1, 0 or 1.
    ``n`` is the length of the names that a probe can match.
    """
    name_entries_df = names_df.selectExpr(
        "scope",
        "text",
        "rank",
        "false AS is_probe",
        *(f"0 AS shift_{w}" for w in windows),
    )
    probe_entries_df = probes_df.selectExpr(
        "scope", "text", "NULL AS rank", "true AS is_probe"
    )
    for w in windows:
        probe_entries_df = probe_entries_df.selectExpr(
            "*", f"explode(array(-1, 0, 1)) AS shift_{w}"
        )
    name_length = " - ".join(["length(text)", *(f"shift_{w}" for w in windows)])
    start_exprs = (f"0 AS start_{w}" for w in windows)
    entries_df = name_entries_df.union(probe_entries_df).selectExpr(
        "*", f"{name_length} AS n", f"2 * ({name_length}) + 1 AS width", *start_exprs
    )
    return entries_df.filter("n >= 0")


def _split_windows(entries_df: DataFrame, windows: range) -> DataFrame:
    """Split each window and compute a blocking key for every combination of subwindows."""
    df = entries_df.selectExpr(
        "*", f"CAST(ceil(width / {_PIECES_PER_SPLIT}) AS int) AS piece"
    )
    for w in windows:
        subwindow_starts = (
            f"sequence(start_{w}, least(start_{w} + width - 1, 2 * n), piece)"
        )
        df = df.selectExpr(
            f"* EXCEPT (start_{w})", f"explode({subwindow_starts}) AS start_{w}"
        )
    df = df.selectExpr("* EXCEPT (width, piece)", "piece AS width")

    unmasked = []
    conditions = [f"start_{w - 1} <= start_{w}" for w in windows[1:]]
    offset, total_shift = "0", "0"
    for w in windows:
        mask_start = f"(start_{w} DIV 2)"
        mask_end = f"least((start_{w} + width) DIV 2, n)"
        unmasked.append(
            f"substring(text, {offset} + {total_shift} + 1, {mask_start} - {offset})"
        )
        # The number of probe characters in a window must be between 0 and the window's width.
        conditions.append(f"{mask_end} - {mask_start} + shift_{w} BETWEEN 0 AND width")
        offset = mask_end
        total_shift = f"{total_shift} + shift_{w}"
    unmasked.append(f"right(text, n - {offset})")

    mask_columns = ", ".join(["n", "width", *(f"start_{w}" for w in windows)])
    blocking_key = f"xxhash64(scope, {mask_columns}, {', '.join(unmasked)})"
    return df.filter(" AND ".join(conditions)).selectExpr(
        "*", f"{blocking_key} AS block"
    )


def _find_shared_blocks(entries_df: DataFrame, max_block_rows: int) -> DataFrame:
    """Find blocks with probes, names and more than one distinct text, shuffling only hashes."""
    blocks_df = aggregate(
        entries_df,
        ["block"],
        is_crowded=f"count(*) > {max_block_rows}",
        can_narrow="max(width) > 1",
        is_shared="any(is_probe) AND NOT every(is_probe)",
        is_mixed="min(xxhash64(text)) != max(xxhash64(text))",
    )
    return blocks_df.filter("is_shared AND is_mixed").drop("is_shared", "is_mixed")


def _generate_candidate_pairs(entries_df: DataFrame) -> DataFrame:
    """Pair each probe with every name in its block, or only the best one in an oversized block."""
    probes_df = entries_df.filter("is_probe").selectExpr(
        "block", "scope", "text AS probe"
    )
    names_df = entries_df.filter("NOT is_probe").selectExpr(
        "*", "IF(is_crowded, '', text) AS told_apart"
    )
    best_df = aggregate(
        names_df, ["block", "scope", "told_apart"], best="min(struct(rank, text))"
    )
    return probes_df.join(best_df, ["block", "scope"]).selectExpr(
        "scope", "probe", "best.text AS name", "best.rank AS rank"
    )


def _with_distance(pairs_df: DataFrame, max_edits: int) -> DataFrame:
    """Add the edit ``distance``, which is exact for values between 0 and ``max_edits``.

    Long strings are first trimmed of their common prefix and suffix. If the remainder is still
    long, each end needs one edit, so the distance is 2 if and only if the middle parts are equal.
    """
    min_length = "least(length(probe), length(name))"
    trimmed_df = (
        pairs_df.selectExpr("*", f"{min_length} AS shorter")
        .selectExpr("*", f"{_common_affix_length('left', 'shorter')} AS head")
        .selectExpr("*", f"{_common_affix_length('right', 'shorter - head')} AS tail")
        .selectExpr(
            *pairs_df.columns,
            "substring(probe, head + 1, length(probe) - head - tail) AS a",
            "substring(name, head + 1, length(name) - head - tail) AS b",
        )
    )
    # Characters consumed from each string by a substitution, a deletion and an insertion.
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    middle_matches = " OR ".join(
        f"substring(a, {1 + i}, length(a) - {i + k}) = substring(b, {1 + j}, length(b) - {j + m})"
        for i, j in edit_offsets
        for k, m in edit_offsets
    )
    distance = f"""CASE WHEN length(a) <= {_SHORT_TEXT} THEN levenshtein(a, b, {max_edits})
                        WHEN {middle_matches} THEN 2 END"""
    return trimmed_df.selectExpr(*pairs_df.columns, f"{distance} AS distance")


def _common_affix_length(side: str, max_length: str) -> str:
    """Build a binary search for long strings' common prefix (left) or suffix (right) length."""
    next_length = "known + shiftleft(1, power)"
    affix_matches = f"{next_length} <= {max_length} AND {side}(probe, {next_length}) = {side}(name, {next_length})"
    search_expr = f"aggregate(sequence(30, 0), 0, (known, power) -> IF({affix_matches}, {next_length}, known))"
    return f"IF(length(probe) <= {_SHORT_TEXT}, 0, {search_expr})"

"""Subtractable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into one cell in each of three tables. A cell stores a count, the XOR of its digests
and the XOR of their checksums. Subtracting the sketches of two versions cancels their shared paragraphs.
A pure cell holds a single digest, which can be recovered and removed from its other cells to expose more.
If this peeling stalls, both sketches are rebuilt with four times as many cells.

Based on Goodrich and Mitzenmacher, "Invertible Bloom lookup tables" (2011), and Eppstein et al., "What's the
difference?" (2011). Everything is a per-row column expression, so there is no shuffle. Sketches store only
non-empty cells, which keeps the cost nearly linear in the number of paragraphs at any width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from raincheck.llm.expressions import bind, split_lines, strip_ascii
from raincheck.operators.frames import with_column_computed_once

_NUM_TABLES = 3
_GROWTH_FACTOR = 4
# The final width far exceeds the number of paragraphs that a Spark string can hold.
_MAX_RETRIES = 20
# Peeling that needs more rounds is treated as stalled and retried with a wider sketch.
_PEELING_ROUNDS = 24


def compare_versions(
    df: DataFrame,
    versions: Sequence[str] = (),
    text_column: str = "text",
    width: int = 16,
) -> DataFrame:
    """Fingerprint a text column and compare it with the columns named in ``versions``.

    Adds ``fingerprint``, plus ``<version>_fingerprint`` and ``<version>_difference`` for each version,
    replacing existing columns with those names. Each difference is a struct of:

    - ``removed`` and ``added``: the sorted digests of the paragraphs found only in the text and only in the
      version, respectively; use :func:`paragraph_digests` to map them back to paragraphs;
    - ``likeness``: the Jaccard similarity of the paragraph sets, from 0 to 1;
    - ``cells``: the sketch size at which peeling succeeded.

    ``width`` is the number of cells per table. A fingerprint can recover about twice that many differences.

    A paragraph is a line stripped of surrounding whitespace. Blank lines, duplicates and order are ignored,
    so null, empty and blank texts share a fingerprint and have a similarity of 1. Every row, including
    duplicates, is compared independently and in full.
    """
    sketches = {name: col("_sketches")[name] for name in [text_column, *versions]}
    input_columns = [col("_row")[name].alias(name) for name in df.columns]
    with_sketches = with_column_computed_once(
        df.select(struct("*").alias("_row")),
        "_sketches",
        struct(
            *(_build_sketch(col("_row")[name], width).alias(name) for name in sketches)
        ),
    )
    results = {
        "fingerprint": _serialize_fingerprint(sketches[text_column]["cells"], width)
    }
    for name in versions:
        results[f"{name}_fingerprint"] = _serialize_fingerprint(
            sketches[name]["cells"], width
        )
        results[f"{name}_difference"] = _diff_sketches(
            sketches[text_column], sketches[name], width
        )
    passthrough_columns = [
        column
        for name, column in zip(df.columns, input_columns)
        if name.lower() not in map(str.lower, results)
    ]
    return with_sketches.select(
        *passthrough_columns, *(value.alias(name) for name, value in results.items())
    )


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Recover the ``removed`` and ``added`` digests from two stored fingerprints, without the source texts.

    Returns null if either fingerprint is null, their widths differ, or the difference is too large to
    recover at that width. Only those pairs need :func:`compare_versions` on the texts.
    """
    old_width, new_width = (
        substring_index(value, "/", 1).cast("long") for value in (old, new)
    )
    peeled = _peel(
        _subtract_cells(_parse_fingerprint(old), _parse_fingerprint(new)), old_width
    )
    diff = bind(
        peeled,
        lambda state: when(
            size(state["cells"]) == 0, struct(*_removed_and_added_columns(state))
        ),
    )
    return when(old_width == new_width, diff)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of a text's paragraphs, in order of appearance."""
    paragraphs = F.filter(
        transform(split_lines(text), strip_ascii), lambda paragraph: paragraph != ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def _build_sketch(text: Column, width: int) -> Column:
    def with_cells(digests: Column) -> Column:
        return struct(
            digests.alias("digests"),
            _insert_digests(digests, lit(width).cast("long")).alias("cells"),
        )

    return bind(paragraph_digests(text), with_cells)


def _diff_sketches(old: Column, new: Column, width: int) -> Column:
    def retry_if_stalled(state: Column, _attempt: Column) -> Column:
        def rebuild_and_peel(new_width: Column) -> Column:
            return _peel(
                _subtract_cells(
                    _insert_digests(old["digests"], new_width),
                    _insert_digests(new["digests"], new_width),
                ),
                new_width,
            )

        return when(size(state["cells"]) == 0, state).otherwise(
            bind(state["width"] * _GROWTH_FACTOR, rebuild_and_peel)
        )

    def build_result(state: Column) -> Column:
        total_count = size(old["digests"]) + size(new["digests"])
        diff_count = size(state["found"])
        similarity = coalesce(
            try_divide(total_count - diff_count, total_count + diff_count), lit(1.0)
        )
        return struct(
            *_removed_and_added_columns(state),
            similarity.alias("likeness"),
            (state["width"] * _NUM_TABLES).alias("cells"),
        )

    initial_state = _peel(
        _subtract_cells(old["cells"], new["cells"]), lit(width).cast("long")
    )
    return aggregate(
        array_repeat(lit(0), _MAX_RETRIES),
        initial_state,
        retry_if_stalled,
        build_result,
    )


def _removed_and_added_columns(state: Column) -> list[Column]:
    def select_digests(sign: int) -> Column:
        return sort_array(
            F.filter(state["found"], lambda item: item["count"] == sign)["digest"]
        )

    return [select_digests(1).alias("removed"), select_digests(-1).alias("added")]


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _digest_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return a digest's cell entries, one per table."""
    indices = (
        pmod(xxhash64(digest, lit(table)), width) + width * table
        for table in range(_NUM_TABLES)
    )
    return array(
        *(_make_cell(index, count, digest, xxhash64(digest)) for index in indices)
    )


def _insert_digests(digests: Column, width: Column) -> Column:
    return _sum_entries(
        flatten(
            transform(digests, lambda digest: _digest_entries(digest, lit(1), width))
        )
    )


def _subtract_cells(left: Column, right: Column) -> Column:
    negated = transform(
        right,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    return _sum_entries(concat(left, negated))


def _sum_entries(entries: Column) -> Column:
    """Sum entries by cell index (``place``) and return the non-empty cells in index order."""

    def add_entry(cell: Column, entry: Column) -> Column:
        xor_sums = (
            cell[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        )
        return _make_cell(cell["place"], cell["count"] + entry["count"], *xor_sums)

    def build_cells(sorted_entries: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~get(sorted_entries, index)["place"].eqNullSafe(
                get(sorted_entries, index - 1)["place"]
            )

        def sum_run(start: Column, stop: Column) -> Column:
            first_entry = get(sorted_entries, start)
            remaining_indices = sequence(start + 1, stop - 1)
            total = aggregate(
                remaining_indices,
                first_entry,
                lambda acc, index: add_entry(acc, get(sorted_entries, index)),
            )
            return when(stop - start > 1, total).otherwise(first_entry)

        return bind(
            F.filter(sequence(lit(0), size(sorted_entries)), is_run_boundary),
            lambda offsets: transform(
                offsets, lambda start, run: sum_run(start, get(offsets, run + 1))
            ),
        )

    return F.filter(
        bind(sort_array(entries), build_cells),
        lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0),
    )


def _peel(cells: Column, width: Column) -> Column:
    """Peel pure cells, returning the signed digests ``found`` and the remaining ``cells`` (empty on success)."""

    def make_state(
        remaining_cells: Column, recovered: Column, made_progress: Column
    ) -> Column:
        return struct(
            remaining_cells.alias("cells"),
            recovered.alias("found"),
            made_progress.alias("moving"),
            width.alias("width"),
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == xxhash64(cell["digest"])
        )

    def to_signed_digest(cell: Column) -> Column:
        return struct(cell["digest"].alias("digest"), cell["count"].alias("count"))

    def peel_round(state: Column, _round: Column) -> Column:
        def remove_digests(items: Column) -> Column:
            negated = flatten(
                transform(
                    items,
                    lambda item: _digest_entries(item["digest"], -item["count"], width),
                )
            )
            remaining_cells = _sum_entries(concat(state["cells"], negated))
            return make_state(
                remaining_cells, concat(state["found"], items), size(items) > 0
            )

        pure_digests = _distinct(
            transform(F.filter(state["cells"], is_pure), to_signed_digest)
        )
        return when(state["moving"], bind(pure_digests, remove_digests)).otherwise(
            state
        )

    empty_digests = array().cast("array<struct<digest: bigint, count: int>>")
    return aggregate(
        array_repeat(lit(0), _PEELING_ROUNDS),
        make_state(cells, empty_digests, lit(True)),
        peel_round,
    )


def _distinct(items: Column) -> Column:
    """Deduplicate an array by sorting, since ``array_distinct`` takes quadratic time on structs."""
    return bind(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, index: ~item.eqNullSafe(get(sorted_items, index - 1)),
        ),
    )


def _serialize_fingerprint(cells: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            cell["place"],
            cell["count"],
            F.hex(cell["digest"]),
            F.hex(cell["checksum"]),
        )

    return concat(
        lit(f"{width}/"), lower(array_join(transform(cells, serialize_cell), ","))
    )


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        xor_sums = (conv(fields[index], 16, -10).cast("long") for index in (2, 3))
        return _make_cell(fields[0].cast("long"), fields[1].cast("int"), *xor_sums)

    serialized_cells = array_remove(
        split(substring_index(fingerprint, "/", -1), ","), ""
    )
    return transform(serialized_cells, lambda cell: bind(split(cell, ":"), parse_cell))

"""Fallback strategies for extracting a main field from irregular pages, given all table rows in a single array.

These strategies are heuristic, so they reject header cells, separators such as ``:`` and values containing a label.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions.page_tables import LABELS, first_non_null


def get_candidate_rows(rows: Column) -> Column:
    """Pair each row's ``cells`` with the row ``below``, skipping rows under a header, where labels are just data."""

    def pair_with_next_row(row: Column, index: Column) -> Column:
        prev_row, next_row = (
            F.coalesce(F.get(rows, index + offset), F.array()) for offset in (-1, 1)
        )
        is_data_row = F.size(F.filter(prev_row["text"], _has_label)) > F.greatest(
            F.lit(1), F.size(prev_row) / 2
        )
        return F.when(
            ~is_data_row, F.struct(row.alias("cells"), next_row.alias("below"))
        )

    return F.array_compact(F.transform(rows, pair_with_next_row))


def neighbour_reading(rows: Column, field: str) -> Column:
    """Extract the value of the cell immediately after the label, at any position in a row."""
    return first_non_null(
        F.transform(
            rows["cells"],
            lambda cells: _extract_cell_value(
                F.get(_cells_after_label(cells, field), 0)
            ),
        )
    )


def header_reading(rows: Column, field: str) -> Column:
    """Extract the value of the cell below the label in any row, even if the next row belongs to another table."""

    def extract_below_label(label_cell: Column, value_cell: Column) -> Column:
        return F.when(
            label_cell["text"].contains(LABELS[field]), _extract_cell_value(value_cell)
        )

    return first_non_null(
        F.flatten(
            F.transform(
                rows,
                lambda row: F.zip_with(row["cells"], row["below"], extract_below_label),
            )
        )
    )


def sibling_reading(rows: Column, field: str) -> Column:
    """Extract the value of the first cell after the label that contains a letter or digit."""

    def extract_value(cells: Column) -> Column:
        return _extract_cell_value(
            F.get(
                F.filter(
                    _cells_after_label(cells, field),
                    lambda cell: _has_alphanumeric(cell["text"]),
                ),
                0,
            )
        )

    return first_non_null(F.transform(rows["cells"], extract_value))


# Strategies by name, in priority order. Each takes the output of ``get_candidate_rows``.
EXTRACTION_STRATEGIES = {
    "neighbour": neighbour_reading,
    "header": header_reading,
    "sibling": sibling_reading,
}


def _cells_after_label(cells: Column, field: str) -> Column:
    label_pos = F.array_position(
        F.transform(cells["text"], lambda text: text.contains(LABELS[field])), True
    ).cast("int")
    return F.when(label_pos > 0, F.slice(cells, label_pos + 1, F.size(cells)))


def _extract_cell_value(cell: Column) -> Column:
    return F.when(
        ~cell["is_header"]
        & _has_alphanumeric(cell["text"])
        & ~_has_label(cell["text"]),
        cell["text"],
    )


def _has_label(text: Column) -> Column:
    return text.rlike("|".join(LABELS.values()))


def _has_alphanumeric(text: Column) -> Column:
    return text.rlike(r"[\p{L}\p{N}]")

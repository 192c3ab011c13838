"""Expressions that extract a stop's record from a page's parsed tables (``markup.TABLES_TYPE``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopledger.functions import let, alias_columns
from stopledger.functions.text import distinct_items

# The website's column labels by field, and the heading that precedes a search result.
LABELS = {
    "road_name": "Road Name",
    "bus_description": "Bus Stop Description",
    "bus_services": "Bus Services",
    "mrt_lrt_station": "MRT/LRT Station",
}
RESULT_MARKER = "Searched Result for Bus Stop Code"

MAIN_FIELDS = ("road_name", "bus_description")

# Signals that identify a result table, from highest to lowest priority. The first three are based on styling.
RESULT_TABLE_SIGNALS = ("maintable", "tbl", "width", "marker", "shape")


def is_label(text: Column) -> Column:
    """Return whether a value is a column label from a header rather than data."""
    return F.coalesce(text.isin(*LABELS.values()), F.lit(False))


def nullify_empty_or_label(text: Column) -> Column:
    """Replace empty strings and column labels with null."""
    return F.when(~text.isin("", *LABELS.values()), text)


def first_non_null(values: Column) -> Column:
    """Return the first non-null element of an array."""
    return F.get(F.array_compact(values), 0)


def with_readings(table: Column) -> Column:
    """Add a ``readings`` struct with the values extracted by column ``header`` and by row ``labels``.

    The struct is null if no cell contains a main field's label.
    """
    rows = table["rows"]

    def extract_values(header_pos: Column) -> Column:
        header_values = last_value_per_field(
            pair_cells_with_headers(
                F.get(rows, header_pos - 1), F.get(rows, header_pos)
            )
        )
        return F.when(
            header_pos > 0,
            _struct(header=header_values, labels=_extract_by_label(rows)),
        )

    first_labelled_pos = F.array_position(F.transform(rows, has_main_label), True).cast(
        "int"
    )
    return table.withField("readings", let(first_labelled_pos, extract_values))


def result_table(tables: Column) -> Column:
    """Return the table containing the search result, with the matching signal in ``found_by``, or null if none matches.

    Expects tables processed by ``with_readings``. Candidates are the tables with the page's highest-priority style,
    then those after the marker; the first with a main field's label is selected. Falls back to the first table with
    at least two rows and two columns.
    """

    def select_best_match(best_style_rank: Column) -> Column:
        def rank_table(table: Column, index: Column) -> Column:
            rows = table["rows"]
            is_labelled = table["readings"].isNotNull()
            signal_rank = (
                F.when(
                    is_labelled & (_table_style_rank(table) == best_style_rank),
                    best_style_rank,
                )
                .when(
                    is_labelled & table["after_marker"],
                    RESULT_TABLE_SIGNALS.index("marker"),
                )
                .when(
                    (F.size(rows) >= 2) & (F.size(F.get(rows, 0)) >= 2),
                    RESULT_TABLE_SIGNALS.index("shape"),
                )
            )
            return F.when(
                signal_rank.isNotNull(), _struct(sign=signal_rank, place=index)
            )

        return F.array_min(F.transform(tables, rank_table))

    def get_matched_table(best_match: Column) -> Column:
        return F.get(tables, best_match["place"]).withField(
            "found_by", F.get(F.lit(list(RESULT_TABLE_SIGNALS)), best_match["sign"])
        )

    return let(
        let(F.array_min(F.transform(tables, _table_style_rank)), select_best_match),
        get_matched_table,
    )


def extract_record_fields(matched_table: Column, tables: Column) -> dict[str, Column]:
    """Extract the four fields from a page's result table, falling back to other tables for missing main fields."""

    def extract_main_field(field: str) -> Column:
        def get_value(readings: Column) -> Column:
            return F.coalesce(readings["header"][field], readings["labels"][field])

        return F.coalesce(
            get_value(matched_table["readings"]),
            first_non_null(F.transform(tables["readings"], get_value)),
        )

    header_values = matched_table["readings"]["header"]
    return {
        field: (
            extract_main_field(field) if field in MAIN_FIELDS else header_values[field]
        )
        for field in LABELS
    }


def has_main_label(row: Column) -> Column:
    """Return whether any cell in the row contains the road name or description label."""
    road_label, description_label = (LABELS[field] for field in MAIN_FIELDS)
    return F.exists(
        row["text"],
        lambda text: text.contains(road_label) | text.contains(description_label),
    )


def pair_cells_with_headers(header_row: Column, data_row: Column) -> Column:
    """Pair the ``text`` of each ``td`` cell in the data row with the ``field`` identified by its header."""

    def to_pair(cell: Column, index: Column) -> Column:
        header_text = F.get(header_row, index)["text"]
        field = F.coalesce(
            *(
                F.when(header_text.contains(label), field)
                for field, label in LABELS.items()
            )
        )
        services = F.when(
            field == "bus_services", F.array_join(distinct_items(cell["items"]), ", ")
        )
        return _struct(field=field, text=F.coalesce(services, cell["text"]))

    return F.transform(F.filter(data_row, lambda cell: ~cell["is_header"]), to_pair)


def last_value_per_field(pairs: Column) -> Column:
    """Build a struct of all four fields from ``pair_cells_with_headers`` output, using each field's last value."""

    def get_last_value(pairs: Column, field: str) -> Column:
        return nullify_empty_or_label(
            _last_element(F.filter(pairs, lambda pair: pair["field"] == field))["text"]
        )

    return let(
        pairs,
        lambda bound_pairs: _struct(
            **{field: get_last_value(bound_pairs, field) for field in LABELS}
        ),
    )


def _table_style_rank(table: Column) -> Column:
    return (
        F.when(
            F.array_contains(table["classes"], "maintable"),
            RESULT_TABLE_SIGNALS.index("maintable"),
        )
        .when(
            F.array_contains(table["classes"], "tbl"), RESULT_TABLE_SIGNALS.index("tbl")
        )
        .when(table["width"] == "100%", RESULT_TABLE_SIGNALS.index("width"))
    )


def _extract_by_label(rows: Column) -> Column:
    """Extract each main field from the second cell of the last row whose first cell contains its label."""

    def get_value(label: str) -> Column:
        labelled_rows = F.filter(
            rows, lambda row: (F.size(row) >= 2) & row[0]["text"].contains(label)
        )
        return nullify_empty_or_label(_last_element(labelled_rows)[1]["text"])

    return _struct(**{field: get_value(LABELS[field]) for field in MAIN_FIELDS})


def _last_element(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def _struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))

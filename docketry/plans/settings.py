"""Dataset label, column and split settings, defined in code or as a table of requests."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docketry.functions.spans import rename_label
from docketry.functions.sql import let
from docketry.labels import CORE_LABELS, LEGACY_RENAMES
from docketry.operators.documents import CSV, JSON, OFFSET, explode_spans
from docketry.operators.joins import repeat_for_each
from docketry.operators.splitting import DEFAULT_TRAIN_PROPORTION, validate_proportion
from docketry.sources.csv_exports import SPAN_COLUMNS

BY_SOURCE = "Source"
BY_LABEL = "label"

# Column names used internally while a dataset is being built.
_RESERVED_COLUMNS = tuple(
    """doc_id origin row_id file_name source text label spans parse_error spans_before kept_spans dataset_name stratum
    train_proportion seed split""".split()
)


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for one dataset, validated on construction so that invalid values fail before any job runs.

    ``extra_columns`` are additional span CSV columns to keep; they are null for documents from other export formats.
    ``stratify_column`` is an extra column, ``Source``, or ``label`` to stratify by each document's retained labels.
    """

    labels: tuple[str, ...] = CORE_LABELS
    train_proportion: float = DEFAULT_TRAIN_PROPORTION
    stratify_column: str = BY_SOURCE
    csv_renames: Mapping[str, str] = field(default_factory=LEGACY_RENAMES.copy)
    json_renames: Mapping[str, str] = field(default_factory=dict)
    seed: int = 0
    extra_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_proportion(self.train_proportion)
        if self.stratify_column not in (
            choices := (BY_SOURCE, BY_LABEL, *self.extra_columns)
        ):
            raise ValueError(
                f"Stratify by one of the kept columns {choices}, not by {self.stratify_column!r}."
            )
        names = [*_RESERVED_COLUMNS, *map(str.lower, self.extra_columns)]
        if len(set(names)) < len(names) or any(
            name.startswith("_") or not name for name in names
        ):
            raise ValueError(
                f"Extra columns need distinct names, without a leading underscore and not {_RESERVED_COLUMNS}."
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of a span CSV export that the dataset keeps."""
        return (*SPAN_COLUMNS, *self.extra_columns)

    @property
    def renames_by_origin(self) -> dict[str, Mapping[str, str]]:
        """The label mapping for each export format. Offset exports are CSV files, so they use the CSV mapping."""
        return {
            CSV: self.csv_renames,
            OFFSET: self.csv_renames,
            JSON: self.json_renames,
        }

    @classmethod
    def from_request(cls, request: Row) -> "DatasetSettings":
        """Build settings from a row returned by ``validate_requests``."""
        return cls(
            tuple(request.labels),
            request.train_proportion,
            request.stratify_column,
            request.csv_renames,
            request.json_renames,
        )


DEFAULT_DATASET_SETTINGS = DatasetSettings()


def _rename_map_sql(entries_sql: str) -> str:
    """Build SQL that converts an array of old/new label pairs to a map.

    Entries containing a null are ignored. If an old label is duplicated, its last entry is used.
    """
    return let(
        latest_first=f"""reverse(filter(coalesce({entries_sql}, array()),
                                        entry -> entry.old_label IS NOT NULL AND entry.new_label IS NOT NULL))""",
        result="""map_from_entries(filter(
            latest_first, (entry, place) -> array_position(latest_first.old_label, entry.old_label) = place + 1))""",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalize dataset requests and add a ``problem`` column with the validation error, or null if valid."""
    return requests.selectExpr(
        "dataset_name",
        f"""CASE WHEN (train_proportion BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_proportion'
                 WHEN (stratify_column IN ('{BY_SOURCE}', '{BY_LABEL}')) IS NOT TRUE THEN 'bad_stratify_column'
            END AS problem""",
        "train_proportion",
        "stratify_column",
        "array_distinct(array_compact(coalesce(label_list, array()))) AS labels",
        f"{_rename_map_sql('csv_map_labels')} AS csv_renames",
        f"{_rename_map_sql('json_map_labels')} AS json_renames",
    )


def preview_renames(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the new label and the affected span count for each request, origin and label in use.

    Span counts are aggregated once, regardless of the number of requests.
    """
    grouped_spans = (
        explode_spans(documents, ["origin"])
        .where("label IS NOT NULL")
        .groupBy("origin", "label")
    )
    renames_sql = f"if(origin = '{JSON}', json_renames, csv_renames)"
    return repeat_for_each(
        validate_requests(requests), grouped_spans.agg(F.expr("count(*) AS spans"))
    ).selectExpr(
        "dataset_name",
        "origin",
        "label AS old_label",
        f"{rename_label('label', renames_sql)} AS new_label",
        "spans",
    )

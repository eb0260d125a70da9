"""Validate lookup rows (`id`, `crm_id`, `model`) and resolve them to content types and existing links."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.entities import SYNCED_MODELS, VERSION_COLUMN
from linkwright.functions.expressions import literal, mapped, is_in
from linkwright.functions.keys import MAX_ID_LENGTH, is_too_long, enforce_max_length
from linkwright.operators.frames import aggregate, max_per_key
from linkwright.operators.joins import lookup, prefilter_by_keys
from linkwright.session import run_concurrently
from linkwright.storage.warehouse import Warehouse

LINKS_TABLE = "identity_links"
CONTENT_TYPES_TABLE = "content_types"
STAGED_LOOKUP_TABLE = "staged_lookup_rows"
REJECTED_LOOKUP_TABLE = "rejected_lookup_rows"

# Join key for links. Uniqueness is not enforced.
LINK_KEY = ["object_id", "content_type_id"]
UNKNOWN_CONTENT_TYPE_ID = 0
# Declared maximum lengths of the staged string columns, in characters.
STAGED_MAX_LENGTHS = {"id": MAX_ID_LENGTH, "crm_id": MAX_ID_LENGTH, "model": 100}


@dataclass(frozen=True)
class ContentTypes:
    """The content type id of each synced model registered in the application (the lowest, if it has several)."""

    models: Sequence[str]
    known: Mapping[str, int]

    @classmethod
    def read(
        cls, content_types: DataFrame, models: Sequence[str] = SYNCED_MODELS
    ) -> "ContentTypes":
        min_id_exprs = [
            f"min(if(model = {literal(model)}, id, NULL))" for model in models
        ]
        ids = zip(
            models, content_types.selectExpr(*min_id_exprs).collect()[0], strict=True
        )
        return cls(
            models, {model: type_id for model, type_id in ids if type_id is not None}
        )

    @property
    def ids(self) -> dict[str, int]:
        """Content type ids by model, with `UNKNOWN_CONTENT_TYPE_ID` for unregistered models."""
        return {
            model: self.known.get(model, UNKNOWN_CONTENT_TYPE_ID)
            for model in self.models
        }

    @property
    def type_of_model(self) -> str:
        return mapped("model", self.ids, "bigint")

    @property
    def is_matchable_link(self) -> str:
        return (
            f"object_id IS NOT NULL AND {is_in('content_type_id', self.ids.values())}"
        )

    def own_links(self, links: DataFrame) -> DataFrame:
        """Filter links to the registered synced models and add a `model` column."""
        model_by_type_id = {type_id: model for model, type_id in self.known.items()}
        synced_links = links.filter(is_in("content_type_id", model_by_type_id))
        return synced_links.selectExpr(
            "*", f"{mapped('content_type_id', model_by_type_id)} AS model"
        )

    def first_links(self, links: DataFrame) -> DataFrame:
        """Return the lowest-id link (`link_id`, `link_crm_id`) and the link count (`links`) per `LINK_KEY`."""
        return aggregate(
            links.filter(self.is_matchable_link),
            LINK_KEY,
            link_id="min(id)",
            link_crm_id="min_by(crm_id, id)",
            links="count(*)",
        )


class ValidatedLookup:
    """Lookup rows validated against the staging rules. Values that are too long are rejected, never truncated."""

    def __init__(self, rows: DataFrame, types: ContentTypes) -> None:
        validation_expr = f"""CASE WHEN NOT {is_in("model", types.models)} THEN 'other_model'
                           WHEN id IS NULL THEN 'null_id'
                           WHEN {is_too_long("id")} OR {is_too_long("crm_id")} THEN 'too_long'
                           ELSE 'staged' END"""
        self.types = types
        self.judged = rows.selectExpr("*", f"{validation_expr} AS verdict").selectExpr(
            "*",
            f"if(verdict = 'staged', {types.type_of_model}, NULL) AS content_type_id",
        )
        self.staged = self.judged.filter("verdict = 'staged'").withColumnRenamed(
            "id", "object_id"
        )
        self.rejected = self.judged.filter("verdict != 'staged'")
        # Without a version column, rows are ranked by CRM id only.
        self.order = [VERSION_COLUMN] if VERSION_COLUMN in rows.columns else []

    def resolve_rows(self, links: DataFrame) -> DataFrame:
        """Return every staged row with the `link_id` it would update, or null if it would insert a link."""
        return lookup(self.staged, self._first_links(links), LINK_KEY).selectExpr(
            "object_id AS id",
            "crm_id",
            "model",
            "content_type_id",
            "link_id",
            "coalesce(links, 0) AS matches",
        )

    def resolve_keys(self, links: DataFrame) -> DataFrame:
        """Deduplicate the staged rows by `LINK_KEY`, keeping the highest-ranked, and add the `link_id` to update.

        `offered` counts the input rows per key; `typed` counts those whose model is registered in the application.
        """
        typed_count_expr = f"count_if({is_in('model', self.types.known)})"
        deduplicated = max_per_key(
            self.staged,
            LINK_KEY,
            [*self.order, "crm_id"],
            offered="count(*)",
            typed=typed_count_expr,
        )
        return deduplicated.join(
            self._first_links(links).drop("links"), LINK_KEY, "left"
        )

    def _first_links(self, links: DataFrame) -> DataFrame:
        return self.types.first_links(
            prefilter_by_keys(links, self.staged.select(*LINK_KEY))
        ).drop("link_crm_id")


def stage_lookup_rows(warehouse: Warehouse, rows: DataFrame) -> dict[str, int]:
    """Write valid rows to the staging table with `max_length` column metadata, and quarantine the rest."""
    tx = warehouse.begin()
    validated = ValidatedLookup(rows, ContentTypes.read(tx[CONTENT_TYPES_TABLE]))
    constrained_columns = [
        F.expr(enforce_max_length(name, length)).alias(
            name, metadata={"max_length": length}
        )
        for name, length in STAGED_MAX_LENGTHS.items()
    ]
    staged = validated.judged.filter("verdict = 'staged'").select(
        *constrained_columns, "verdict", "content_type_id"
    )
    report = run_concurrently(
        tx.spark,
        {
            "staged": lambda: tx.replace(STAGED_LOOKUP_TABLE, staged)["rows"],
            "rejected": lambda: tx.append_once(
                REJECTED_LOOKUP_TABLE, validated.rejected
            ),
        },
    )
    tx.commit("stage_lookup", report)
    return report

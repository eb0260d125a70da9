"""Reconstruct paginated pulls from a log of CRM API responses, for any number of CRM instances.

The log is unordered and has one row per request: `answer_id`, `instance_id`, `request` (`token`, an entity name
for the first page of its query, or a next-page link) and `body`. A pull's pages are connected only by their
links. These are resolved by pointer jumping, so a pull of a million pages takes twenty iterations and is never
collected on a single node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkwright.entities import SYNCED_ENTITIES, VERSION_COLUMN, EntitySpec
from linkwright.functions.expressions import literal
from linkwright.marks import Marks
from linkwright.operators.ancestry import find_roots
from linkwright.operators.frames import (
    aggregate,
    union_all,
    explode_structs,
    max_per_key,
)
from linkwright.operators.joins import lookup
from linkwright.sources.crm import shape
from linkwright.sources.crm_service import VERSION_FIELD
from linkwright.sources.pages import parse_pages
from linkwright.storage.staging import Staging

_PULL_KEY = ["instance_id", "entity"]
_TIMESTAMP_TZ_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)\z"


class RecordedPulls:
    """One reconstructed pull per instance and spec. For repeated requests, the latest valid response is used.

    `outcomes` holds each pull's `status`, the first match among `no_token`, `not_asked`, `loop`, `bad_page`
    (an error or malformed response), `missing_page`, `tangled` (an unrelated page links into the chain),
    `count_mismatch` and `complete`. Complete pulls also have `pages` and `records` counts. The DataFrame is
    backed by `staging`.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        staging: Staging,
        specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
    ) -> None:
        self._specs = specs
        fields = [
            *dict.fromkeys(field for spec in specs for field in spec.fields),
            VERSION_FIELD,
        ]
        page_responses_df = responses_df.filter("request != 'token'").select(
            "answer_id", "instance_id", "request", "body"
        )
        self._parsed = staging.keep(parse_pages(page_responses_df, fields).drop("body"))
        order_columns = ["usable", "answer_id", "held", "total_size", "next_link"]
        nodes_df = self._parsed.selectExpr(
            "*", "instance_id || ' ' || request AS node", "held IS NOT NULL AS usable"
        )
        pages_df = staging.keep(
            max_per_key(nodes_df, ["node", "instance_id", "request"], order_columns)
        )

        fault_expr = "CASE WHEN NOT usable THEN 'bad_page' WHEN next_link IS NOT NULL THEN 'missing_page' END"
        label_expr = f"struct(answer_id AS ending, {fault_expr} AS fault)"
        edges_df = pages_df.selectExpr(
            "node",
            "instance_id || ' ' || next_link AS parent",
            f"{label_expr} AS label",
        )
        resolved_df = staging.keep(
            pages_df.join(find_roots(edges_df, staging), "node").select("*", "label.*")
        )
        entity_literals = ", ".join(literal(spec.entity) for spec in specs)
        first_pages_df = resolved_df.filter(
            f"request IN ({entity_literals})"
        ).selectExpr(
            "instance_id",
            "request AS entity",
            "ending",
            "fault",
            "steps + 1 AS length",
            "total_size",
            "true AS asked",
        )
        pull_pages_df = lookup(
            resolved_df.select("ending", "steps", "answer_id", "held"),
            first_pages_df,
            ["ending"],
            "inner",
        )
        self._pages = pull_pages_df.filter("steps < length")

        has_token = "bool_or(request = 'token' AND get_json_object(body, '$.access_token') IS NOT NULL)"
        instances_df = aggregate(responses_df, ["instance_id"], granted=has_token)
        pulls_df = instances_df.selectExpr(
            "*", f"explode(array({entity_literals})) AS entity"
        )
        counts_df = aggregate(
            self._pages, _PULL_KEY, pages="count(*)", records="sum(held)"
        )
        status_df = (
            pulls_df.join(first_pages_df, _PULL_KEY, "left")
            .join(counts_df, _PULL_KEY, "left")
            .selectExpr(
                "*",
                """CASE WHEN NOT granted THEN 'no_token'
                    WHEN asked IS NULL THEN 'not_asked'
                    WHEN ending IS NULL THEN 'loop'
                    WHEN fault IS NOT NULL THEN fault
                    WHEN pages != length THEN 'tangled'
                    WHEN records = total_size THEN 'complete'
                    ELSE 'count_mismatch' END AS status""",
            )
        )
        count_exprs = [
            f"if(status = 'complete', {name}, NULL) AS {name}"
            for name in ("pages", "records")
        ]
        self.outcomes = staging.keep(
            status_df.selectExpr(*_PULL_KEY, "status", *count_exprs)
        )

    def changes(self, watermarks: Marks) -> DataFrame:
        """Return complete pulls' records modified after the watermarks, in the landing schema plus `instance_id`.

        A record whose timestamp is missing or has no time zone may also be new, so it is kept with a null version.
        """
        complete_pulls_df = self.outcomes.filter("status = 'complete'").select(
            *_PULL_KEY
        )
        page_ids_df = lookup(
            self._pages.select(*_PULL_KEY, "answer_id"),
            complete_pulls_df,
            _PULL_KEY,
            "left_semi",
        )
        pages_df = self._parsed.select("answer_id", "records").join(
            page_ids_df, "answer_id"
        )
        version_expr = f"if({VERSION_FIELD} RLIKE r'{_TIMESTAMP_TZ_PATTERN}', try_cast({VERSION_FIELD} AS timestamp), NULL)"
        records_df = explode_structs(pages_df, "records", _PULL_KEY).selectExpr(
            "*", f"{version_expr} AS {VERSION_COLUMN}"
        )

        def get_entity_changes(spec: EntitySpec) -> DataFrame:
            watermark_filter = f"({VERSION_COLUMN} <= {literal(watermarks.of(spec.entity))}) IS NOT TRUE"
            return shape(
                records_df.filter(
                    f"entity = {literal(spec.entity)} AND {watermark_filter}"
                ),
                spec,
                "instance_id",
            )

        return union_all(map(get_entity_changes, self._specs))

"""Suggest application organisations for CRM accounts that the sync cannot match, using only name matching.

The model is trained on accounts that are already linked, and is stored as four tables:

- `name_spellings`: abbreviations with their expansions, and stop words that only one side adds;
- `name_index`: for each signature of the application's names, the organisation count and one representative;
- `name_holders`: the organisation id for each `holder`, a numeric hash that keeps the index small;
- `match_reliability`: how often each kind of signature identified the correct organisation.

Names are never compared pairwise. An account joins to one index row per signature, however many organisations
share it, so the cost is linear in the total length of the names.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN
from linkwright.functions.expressions import literal
from linkwright.functions.keys import is_non_empty
from linkwright.functions.names import (
    MatchKind,
    word_set_hash,
    signature_kind,
    fuzzy_signatures,
    signature,
    words,
)
from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup, repartition_for_compute
from linkwright.session import run_concurrently
from linkwright.sources.tables import Tables
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse

SPELLINGS_TABLE = "name_spellings"
NAME_INDEX_TABLE = "name_index"
NAME_HOLDERS_TABLE = "name_holders"
RELIABILITY_TABLE = "match_reliability"
SUGGESTIONS_TABLE = "suggested_links"

# A replacement is learned only if at least this many, and over half, of the pairs containing its word support it.
MIN_EXAMPLES = 2
# Each name expands to at most about 30 signatures.
_NAME_BYTES_PER_TASK = 4 << 20


def suggest_links(
    warehouse: Warehouse,
    accounts: DataFrame,
    organisations: DataFrame,
    train_before: datetime,
) -> dict[str, float | None]:
    """Train on linked accounts modified before `train_before`, and write suggestions for all other accounts.

    The remaining linked accounts form a held-out test set; the report gives its accuracy as `share_right`.
    """
    labels = organisations.selectExpr(
        "id AS external_id__c", "id AS linked_id", "name AS app_name"
    )
    with Staging(warehouse.spark) as staging:
        labelled = staging.keep(lookup(accounts, labels, ["external_id__c"]))
        is_training_row = (
            f"linked_id IS NOT NULL AND {VERSION_COLUMN} < {literal(train_before)}"
        )
        matches = train(
            warehouse,
            labelled.filter(is_training_row),
            organisations,
            accounts.select("name"),
            staging,
        )

        tx = warehouse.begin()
        accounts_to_score = labelled.filter(f"NOT ({is_training_row})")
        suggestions = _score_matches(
            tx, accounts_to_score.select("id", "name", "linked_id"), matches
        ).selectExpr(
            "id AS crm_id",
            "linked_id IS NOT NULL AS linked",
            "suggested_id",
            "score",
            "suggested_id = linked_id AS _right",
        )
        counts = tx.replace(
            SUGGESTIONS_TABLE,
            suggestions,
            linked="count_if(linked)",
            right="count_if(_right)",
        )
    report = {
        **counts,
        "share_right": counts["right"] / counts["linked"] if counts["linked"] else None,
    }
    tx.commit("suggest_links", report)
    return report


def train(
    warehouse: Warehouse,
    examples: DataFrame,
    organisations: DataFrame,
    crm_names: DataFrame,
    staging: Staging,
) -> DataFrame:
    """Train and save the model from examples pairing an account's `name` with its `linked_id` and `app_name`.

    An organisation with the same word set as one of the `crm_names` is excluded from fuzzy matching.
    Returns the best matches for `crm_names`, which must include the examples' names, so none is normalised twice.
    """
    tx = warehouse.begin()
    hashed_ids = organisations.selectExpr("xxhash64(id) AS holder", "id")
    jobs = {
        SPELLINGS_TABLE: lambda: tx.replace(
            SPELLINGS_TABLE, _learn_spellings(examples)
        ),
        NAME_HOLDERS_TABLE: lambda: tx.replace(
            NAME_HOLDERS_TABLE,
            aggregate(hashed_ids, ["holder"], suggested_id="min(id)"),
        ),
    }
    report = run_concurrently(tx.spark, jobs)
    normalised = staging.keep(_normalise_distinct_names(crm_names, tx[SPELLINGS_TABLE]))
    crm_signatures = normalised.selectExpr(signature(MatchKind.WORDS, "bag")).distinct()
    app_signatures = _build_signatures(
        _normalise_names(
            organisations.selectExpr("xxhash64(id) AS key", "name"), tx[SPELLINGS_TABLE]
        ),
        crm_signatures,
    )
    tx.replace(
        NAME_INDEX_TABLE,
        aggregate(app_signatures, ["signature"], holders="count(*)", holder="min(key)"),
    )

    labels = examples.selectExpr(
        "xxhash64(name) AS key", "xxhash64(linked_id) AS right_holder"
    )
    matches = staging.keep(_find_best_matches(tx, normalised))
    labelled_matches = lookup(labels, matches, ["key"], "inner")
    # Ratio of correct matches to those expected from choosing a candidate at random; smoothed for rare kinds.
    reliability = (
        "least(1, (count_if(holder = right_holder) + 1) / (sum(1 / holders) + 2))"
    )
    tx.replace(
        RELIABILITY_TABLE,
        aggregate(labelled_matches, ["kind"], reliability=reliability),
    )
    tx.commit("train_name_model", report)
    return matches


def suggest(model: Tables, names: DataFrame) -> DataFrame:
    """Add a `suggested_id` and `score` for each row's `name`; both are null if there is no match.

    A match shared by many organisations has a low score. The caller is responsible for filtering by score.
    """
    return _score_matches(
        model,
        names,
        _find_best_matches(
            model, _normalise_distinct_names(names, model[SPELLINGS_TABLE])
        ),
    )


def _score_matches(model: Tables, names: DataFrame, matches: DataFrame) -> DataFrame:
    # Broadcast the reliability table, which has only one row per signature kind.
    with_reliability = matches.join(
        model[RELIABILITY_TABLE].hint("broadcast"), "kind", "left"
    )
    scored = lookup(
        with_reliability, model[NAME_HOLDERS_TABLE], ["holder"], "inner", like=matches
    ).selectExpr("key", "suggested_id", "coalesce(reliability, 0.5) / holders AS score")
    return lookup(names.selectExpr("*", "xxhash64(name) AS key"), scored, ["key"]).drop(
        "key"
    )


def _learn_spellings(examples: DataFrame) -> DataFrame:
    """Learn a `replacement` per `word`: an empty array for a stop word, or the expansion of an abbreviation."""
    pairs = examples.filter("name IS NOT NULL AND app_name IS NOT NULL").selectExpr(
        f"inline(array(struct({words('name')} AS crm, {words('app_name')} AS app)))"
    )
    directed_pairs = pairs.filter("arrays_overlap(crm, app)").selectExpr(
        "stack(2, crm, app, app, crm) AS (own, other)"
    )
    differences = directed_pairs.selectExpr(
        "array_intersect(own, other) AS shared",
        "array_except(own, other) AS extra",
        "array_except(other, own) AS lacking",
    )
    # Each word gets a candidate replacement: null (unchanged), empty (dropped), or the words its name is missing.
    word_groups = differences.filter(
        "size(lacking) = 0 OR size(extra) <= 1"
    ).selectExpr("stack(2, shared, NULL, extra, lacking) AS (voters, replacement)")
    candidates = word_groups.selectExpr("explode(voters) AS word", "replacement")
    candidate_counts = aggregate(candidates, ["word", "replacement"], n="count(*)")
    top_candidates = aggregate(
        candidate_counts, ["word"], best="max(struct(n, replacement))", total="sum(n)"
    )
    return (
        top_candidates.selectExpr("word", "best.*", "total")
        .filter(f"n >= {MIN_EXAMPLES} AND n * 2 > total")
        # Require expansions to be longer than the word, so two spellings cannot map to each other.
        .filter(
            "size(replacement) = 0 OR length(array_join(replacement, ' ')) > length(word)"
        )
        .select("word", "replacement")
    )


def _normalise_names(names: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the full-name signature, normalised `words` and word set hash (`bag`) for each `key`."""
    non_empty = repartition_for_compute(
        names.filter(is_non_empty("name")), "key", _NAME_BYTES_PER_TASK
    )
    with_signature = non_empty.selectExpr(
        "*", f"{signature(MatchKind.NAME, 'xxhash64(lower(name))')} AS whole_name"
    )
    tokens = with_signature.selectExpr(
        "key", "whole_name", f"posexplode_outer({words('name')}) AS (place, word)"
    )
    normalised_tokens = lookup(tokens, spellings, ["word"]).selectExpr(
        "*", "coalesce(replacement, array(word)) AS spelled"
    )
    ordered_words = "array_compact(flatten(sort_array(collect_list(struct(place, spelled))).spelled))"
    normalised = aggregate(
        normalised_tokens, ["key", "whole_name"], words=ordered_words
    )
    return normalised.selectExpr(
        "*", f"if(size(words) = 0, NULL, {word_set_hash('words')}) AS bag"
    )


def _normalise_distinct_names(names: DataFrame, spellings: DataFrame) -> DataFrame:
    return _normalise_names(
        names.selectExpr("xxhash64(name) AS key", "name").distinct(), spellings
    )


def _build_signatures(
    normalised: DataFrame, reference_signatures: DataFrame
) -> DataFrame:
    """Explode normalised names into (`key`, `signature`) rows.

    Most names match one of the distinct `WORDS` signatures in `reference_signatures` and need no fuzzy signatures.
    """
    words_signature = signature(MatchKind.WORDS, "bag")
    with_join_key = normalised.selectExpr("*", f"{words_signature} AS sought")
    joined = lookup(
        with_join_key,
        reference_signatures.toDF("sought").selectExpr("sought", "sought AS known"),
        ["sought"],
    )
    signatures = f"""CASE WHEN bag IS NULL THEN array(whole_name)
                          WHEN known IS NOT NULL THEN array(whole_name, known)
                          ELSE array(whole_name, {words_signature}) || {fuzzy_signatures("words", "bag")} END"""
    return joined.selectExpr("key", f"explode({signatures}) AS signature")


def _find_best_matches(model: Tables, normalised: DataFrame) -> DataFrame:
    """Return the best index row per name hash (`key`): strongest match kind first, then fewest organisations."""
    index = model[NAME_INDEX_TABLE].selectExpr(
        "*", f"{signature_kind('signature')} AS kind"
    )
    reference_signatures = index.filter(f"kind = {MatchKind.WORDS}").select("signature")
    candidates = lookup(
        _build_signatures(normalised, reference_signatures),
        index,
        ["signature"],
        "inner",
    )
    return aggregate(
        candidates, ["key"], best="min(struct(kind, holders, holder))"
    ).select("key", "best.*")

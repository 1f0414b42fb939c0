"""Mutation testing for the rules: inject defects into clean appraisals and check that exactly those are detected.

Expected defects are declared by each recipe and never derived from a rule, so the two can disagree.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame

from pledgelens.catalog import Catalog, CatalogEntry
from pledgelens.evaluation import scoring
from pledgelens.evaluation.recipes import RANDOM_COLUMNS, DefectRecipe, build_recipes
from pledgelens.evaluation.selection import SEED, assign_quotas, weighted_sample
from pledgelens.functions.draws import uniform, uniform_int_between
from pledgelens.functions.sql import (
    with_columns,
    is_one_of,
    literal,
    literals,
    only_if,
    project,
    named_struct,
)
from pledgelens.operators.key_filter import KeyFilter
from pledgelens.operators.reshape import (
    create_literal_df,
    add_codegen_barrier,
    union_by_name,
)
from pledgelens.operators.sampling import with_sample_position
from pledgelens.policy import PASS
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_COLUMNS, APPRAISAL_TYPES, ID_KEY, ROW_KEY
from pledgelens.sources.scratch import spooled
from pledgelens.sources.store import Store, Version
from pledgelens.validation.staging import enrich_with_lookups, with_typed_columns
from pledgelens.validation.validator import Validator, failure_count_expr

DEFECT_FRACTION = Decimal("0.30")
# Fraction of rows with an advisory defect that also get a blocking defect.
MULTI_DEFECT_FRACTION = 0.25

# Rules that have recipes, in injection order: later defects are applied on top of earlier ones and never undo them.
ADVISORY_RULES = ("R07", "R06", "R08")
BLOCKING_RULES = ("R04", "R03", "R05", "R02", "R01")
INJECTED_RULES = (*ADVISORY_RULES, *BLOCKING_RULES)

# These rules can only be violated on rows where they are evaluable. The other rules' recipes apply to any clean row.
_ELIGIBILITY_COLUMNS = {
    rule_id: f"can_{rule_id.lower()}" for rule_id in ("R03", "R04", "R05", "R06", "R07")
}
_COUNT_COLUMNS = ("planted", "detected", "correct", "missed", "unexpected")


def plant_defects(
    portfolio: Portfolio,
    store: Store,
    fraction: Decimal = DEFECT_FRACTION,
    seed: int = SEED,
    weights: Mapping[str, float] | None = None,
) -> Version:
    """Inject defects into a fraction of the portfolio's clean rows, and store the result along with a defect log.

    Writes the ``damaged`` and ``planted`` tables. Rows that already fail are excluded because their full set of
    defects is unknown; unmodified clean rows act as a control for false positives. Any clean row can be sampled,
    and ``weights`` adjusts the sampling probability per appraiser.
    """
    clean = spooled(_select_clean_rows(portfolio))
    candidates = clean.selectExpr(
        *ID_KEY, "appraiser_id", *_ELIGIBILITY_COLUMNS.values()
    )
    labelled = assign_quotas(
        weighted_sample(candidates, fraction, weights or {}, seed),
        seed=seed,
        eligible=_ELIGIBILITY_COLUMNS,
    )
    labels = spooled(_with_secondary_labels(labelled, seed))
    sample_filter = KeyFilter.of(labels, ID_KEY)
    df = with_columns(
        sample_filter.candidates(clean).join(
            _with_pair_ids(labels, seed), list(ID_KEY), "left"
        ),
        defects="array()",
    )
    df = enrich_with_lookups(
        add_codegen_barrier(with_typed_columns(df, *APPRAISAL_TYPES)), portfolio
    )
    for rule_id in INJECTED_RULES:
        df = _apply_recipes(
            df,
            [
                recipe
                for recipe in build_recipes(portfolio.policy)
                if recipe.rule_id == rule_id
            ],
            seed,
        )

    unmodified = project(
        sample_filter.others(clean), *APPRAISAL_COLUMNS, defects="array()"
    )
    version = store.draft()
    version.write(
        "damaged", union_by_name([df.selectExpr(*unmodified.columns), unmodified])
    )
    version.write(
        "planted",
        version.read("damaged").selectExpr(*ROW_KEY, "inline(defects)").distinct(),
    )
    store.commit(version)
    return version


def evaluate_detection(portfolio: Portfolio, mutated_version: Version) -> DataFrame:
    """Validate the mutated table and score every active rule in every snapshot.

    ``passed`` means a rule had no false negatives or false positives. A rule is not ``tested``, and so does not
    pass, if no row was eligible for its defects or if it has no recipes.
    """
    injected_catalog = Catalog(
        tuple(
            entry
            for entry in portfolio.catalog.active
            if entry.rule_id in INJECTED_RULES
        )
    )
    validator = Validator(
        portfolio.replacing(appraisals=mutated_version.read("damaged")),
        catalog=injected_catalog,
    )
    scores = scoring.scores(
        scoring.compare_defects(
            mutated_version.read("planted"), validator.failures(validator.validate())
        )
    )
    expected_keys = list(
        product(
            portfolio.snapshots, (entry.rule_id for entry in portfolio.catalog.active)
        )
    )
    report = create_literal_df(
        portfolio.spark, {"snapshot": "STRING", "rule_id": "STRING"}, expected_keys
    )
    report = report.join(
        scores.withColumnRenamed("known", "planted"), report.columns, "left"
    ).fillna(0, _COUNT_COLUMNS)
    return project(
        report,
        "*",
        tested="planted > 0",
        passed="planted > 0 AND missed = 0 AND unexpected = 0",
    )


def _select_clean_rows(portfolio: Portfolio) -> DataFrame:
    """Return the rows that fail no active rule and no rule with recipes, along with per-rule eligibility flags."""
    entries = {entry.rule_id: entry for entry in portfolio.catalog.entries}
    injected_entries = {
        rule_id: CatalogEntry(rule_id, None, None, None, None, True)
        for rule_id in INJECTED_RULES
    }
    validator = Validator(
        portfolio,
        catalog=Catalog(tuple({**entries, **injected_entries}.values())),
        in_place=True,
    )
    return project(
        validator.validate().filter(f"{failure_count_expr(validator.active)} = 0"),
        *APPRAISAL_COLUMNS,
        "r03",
        **{
            column: f"{validator.rules[rule_id].column} = '{PASS}'"
            for rule_id, column in _ELIGIBILITY_COLUMNS.items()
        },
    )


def _with_secondary_labels(labelled: DataFrame, seed: int) -> DataFrame:
    """Build each row's ``labels`` array: its primary label, plus a blocking label for some advisory rows."""
    is_multi_defect = f"{is_one_of('label', ADVISORY_RULES)} AND {uniform(seed, 'compound', *ID_KEY)} < {MULTI_DEFECT_FRACTION}"
    rule_index = uniform_int_between(
        0, len(BLOCKING_RULES) - 1, uniform(seed, "second", *ID_KEY)
    )
    secondary_label = only_if(
        is_multi_defect, f"array({literals(BLOCKING_RULES)})[{rule_index}]"
    )
    return project(
        labelled, *ID_KEY, labels=f"array_compact(array(label, {secondary_label}))"
    )


def _with_pair_ids(labels: DataFrame, seed: int) -> DataFrame:
    """Pair the rows labelled for a duplicate id, and set ``pair_id`` to the smaller id in each pair."""
    has_duplicate_label = "array_contains(labels, 'R01')"
    ranked = with_sample_position(
        labels.filter(has_duplicate_label),
        ["snapshot"],
        "appraisal_id",
        uniform(seed, "pair", *ID_KEY),
    )
    pair_window = "OVER (PARTITION BY snapshot, (position + 1) div 2)"
    pair_id = only_if(f"count(*) {pair_window} = 2", f"min(appraisal_id) {pair_window}")
    return union_by_name(
        [
            project(ranked, *labels.columns, pair_id=pair_id),
            labels.filter(f"NOT {has_duplicate_label}"),
        ]
    )


def _apply_recipes(
    df: DataFrame, recipes: Sequence[DefectRecipe], seed: int
) -> DataFrame:
    """Apply a rule's first matching recipe to each eligible row with its label, and record it in ``defects``."""
    rule_id = recipes[0].rule_id
    with_random = with_columns(
        add_codegen_barrier(df),
        **{
            name: uniform(seed, f"{rule_id} {name}", *ID_KEY) for name in RANDOM_COLUMNS
        },
    )
    recipe_cases = " ".join(
        f"WHEN {recipe.suits} THEN {index}" for index, recipe in enumerate(recipes)
    )
    should_inject = f"array_contains(labels, '{rule_id}') AND {_ELIGIBILITY_COLUMNS.get(rule_id, 'true')}"
    with_recipe = with_columns(
        with_random, recipe_no=only_if(should_inject, f"CASE {recipe_cases} END")
    )
    recipe_updates = [_build_column_updates(recipe) for recipe in recipes]

    def build_update_expr(column: str) -> str:
        cases = " ".join(
            f"WHEN {index} THEN {updates[column]}"
            for index, updates in enumerate(recipe_updates)
            if column in updates
        )
        return f"CASE recipe_no {cases} ELSE {column} END"

    return with_columns(
        with_recipe,
        **{
            column: build_update_expr(column)
            for updates in recipe_updates
            for column in updates
        },
    )


def _build_column_updates(recipe: DefectRecipe) -> dict[str, str]:
    rule_ids = (recipe.rule_id, *recipe.also_breaks)
    defect_structs = [
        named_struct(rule_id=literal(rule_id), recipe=literal(recipe.name))
        for rule_id in rule_ids
    ]
    raw_updates = {
        column: f"string({value})" for column, value in recipe.changes.items()
    }
    return {
        **raw_updates,
        **recipe.readings,
        "defects": f"concat(defects, array({', '.join(defect_structs)}))",
    }

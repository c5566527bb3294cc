"""Jobs that run the matching cascade and route unmatched transactions to external services."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, length, lit, max_by

from tallybrook.defaults import HOME_CITY
from tallybrook.functions.text import name_key, raw_name
from tallybrook.jobs.figures import counts_by, totals
from tallybrook.jobs.resolve import MERCHANTS_CREATED_SQL, build_new_links
from tallybrook.jobs.review import build_review_entries
from tallybrook.jobs.runs import EnrichmentRun, logged_run
from tallybrook.operators.joins import semi_join, anti_join, lookup
from tallybrook.operators.keyed import first_per_key, newest_first
from tallybrook.plans import cascade, directory, language_model
from tallybrook.plans.descriptors import with_mapped_category
from tallybrook.plans.ledger import unlinked, unlinked_with_bloom_filter
from tallybrook.session import materialize, parallelism, stage
from tallybrook.sources import journal
from tallybrook.sources.schemas import LEDGER_SCHEMA, conform_to_schema
from tallybrook.sources.store import Store

# The `source` value for merchants created from web search results.
SEARCH_SOURCE = "searxng"
# Spark config key for the command that invokes the LLM.
MODEL_COMMAND_SETTING = "spark.tallybrook.modelCommand"

RUN_COUNTS = {
    "transactions_processed": "count(*)",
    "merchants_found": "count(merchant_id)",
    "merchants_created": MERCHANTS_CREATED_SQL,
}

Matcher = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]


def _match_unlinked(store: Store, matcher: Matcher) -> DataFrame:
    unlinked_df = unlinked_with_bloom_filter(
        *store.read_all("ledger", "transaction_merchants")
    )
    return matcher(
        unlinked_df, *store.read_all("merchants", "search_answers", "rule_entries")
    )


def _match_llm_queued(store: Store) -> DataFrame:
    return _match_unlinked(store, partial(cascade.match_snapshot, only="llm_queued"))


def _filter_llm_queued(matched_df: DataFrame) -> DataFrame:
    return matched_df.filter("status = 'llm_queued'")


def _build_prompts(matched_df: DataFrame, city: str) -> DataFrame:
    return _filter_llm_queued(matched_df).select(
        "transaction_id",
        *(
            "raw_name",
            "cleaned_name",
            "amount",
            "date",
            "category",
            "personal_finance_category",
        ),
        language_model.prompt(city).alias("prompt"),
    )


def with_merchants(
    store: Store, matched_df: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Add the existing merchant, or a new one created from a search result, to each match result.

    Pass `taken`, the output of `summarize_used_link_ids`, to avoid an extra scan of the stored links.
    """
    categorized_df = with_mapped_category(stage(matched_df), store.read("rule_entries"))
    merchant_col = directory.proposed_merchant(
        "cleaned_name", "mapped_category", lit(SEARCH_SOURCE), "confidence"
    )
    merchants = store.read("merchants")
    links = (
        store.read("transaction_merchants")
        if taken is None
        else taken.filter("stale_reason IS NULL")
    )
    return stage(
        directory.find_or_create_merchants(
            categorized_df.select("*", merchant_col), merchants, links, newest_first()
        )
    )


def resolve_unlinked(
    store: Store, matcher: Matcher, taken: DataFrame | None = None
) -> DataFrame:
    """Return the match result for each unlinked transaction, with its existing or new merchant."""
    return with_merchants(store, _match_unlinked(store, matcher), taken)


def publish_matches(
    store: Store,
    job: str,
    resolved_df: DataFrame,
    *,
    use_model: bool = True,
    city: str = HOME_CITY,
    run: EnrichmentRun | None = None,
    taken: DataFrame | None = None,
) -> None:
    """Commit new merchants, links and the queue of unmatched rows, and mark `run` as completed if given.

    These transactions have no existing links, so an append is equivalent to an upsert.
    """
    appends = {
        "merchants": directory.build_new_merchants(resolved_df, store.now),
        "transaction_merchants": build_new_links(
            store, resolved_df.withColumnRenamed("status", "method"), taken
        ),
    }
    if not use_model:
        appends["review_queue"] = build_review_entries(
            store, _filter_llm_queued(resolved_df), "no_match"
        )
    counts = resolved_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in RUN_COUNTS.items())
    )
    store.publish(
        job,
        append=appends,
        replace=(
            {"llm_prompts": _build_prompts(resolved_df, city)} if use_model else None
        ),
        upsert={"enrichment_runs": run.completed(counts)} if run else None,
        report=[counts_by(resolved_df, "status"), totals(resolved_df, **RUN_COUNTS)],
    )


def _enrich(
    store: Store, job: str, matcher: Matcher, dry_run: bool, use_model: bool, city: str
) -> DataFrame:
    if dry_run:
        return resolve_unlinked(store, matcher)
    with logged_run(store) as run:
        resolved_df = resolve_unlinked(store, matcher)
        publish_matches(
            store, job, resolved_df, use_model=use_model, city=city, run=run
        )
    return resolved_df


def enrich_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
    use_model: bool = True,
    city: str = HOME_CITY,
) -> DataFrame:
    """Link unlinked transactions by exact, fuzzy and search matching, newest first.

    A merchant created from a search result also matches older transactions with similar names in the same run.
    Unmatched rows overwrite the prompt queue, or are appended to the review queue if `use_model` is false.
    Returns one row per processed transaction.
    """
    store = Store.for_job(spark, source, output)
    resolved_df = _enrich(
        store, "enrich_transactions", cascade.match_in_order, dry_run, use_model, city
    )
    return resolved_df.select(
        "transaction_id", *cascade.VERDICT_COLUMNS, "merchant_is_new"
    )


def enrich_transactions_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
    use_model: bool = True,
    city: str = HOME_CITY,
) -> DataFrame:
    """Run a cheaper variant of `enrich_transactions` that only matches merchants stored before the run.

    Each name resolved by search creates one merchant, so two spellings of a new business create two merchants.
    """
    store = Store.for_job(spark, source, output)
    resolved_df = _enrich(
        store,
        "enrich_transactions_snapshot",
        cascade.match_snapshot,
        dry_run,
        use_model,
        city,
    )
    return resolved_df.select("transaction_id", *cascade.VERDICT_COLUMNS)


def _resolve_names(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the match result for each requested `raw_name`, and the unlinked transactions with those names."""
    unlinked_df = unlinked(
        *store.read_all("ledger", "transaction_merchants")
    ).withColumn("raw_name", raw_name())
    pending_df = materialize(
        semi_join(unlinked_df, requests, "raw_name").select(
            *cascade.PASSTHROUGH_COLUMNS, "raw_name"
        )
    )
    latest_df = first_per_key(pending_df, "raw_name", newest_first())
    input_df = conform_to_schema(
        requests.join(latest_df, "raw_name", "left").withColumnRenamed(
            "raw_name", "name"
        ),
        LEDGER_SCHEMA,
    )
    matched_df = cascade.match_snapshot(
        input_df, *store.read_all("merchants", "search_answers", "rule_entries")
    )
    return (
        with_merchants(store, matched_df.withColumn("transaction_id", col("raw_name"))),
        pending_df,
    )


def _publish_resolved_names(
    store: Store,
    resolved_df: DataFrame,
    pending_df: DataFrame,
    city: str,
    run: EnrichmentRun,
) -> None:
    enriched_df = lookup(
        pending_df, resolved_df.drop(*cascade.PASSTHROUGH_COLUMNS), "raw_name"
    )
    # A name resolved by search creates a merchant even if it has no pending transactions.
    counts = enriched_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in RUN_COUNTS.items())
    )
    counts = counts.withColumn(
        "merchants_created", resolved_df.selectExpr(MERCHANTS_CREATED_SQL).scalar()
    )
    store.publish(
        "resolve_on_demand",
        append={
            "merchants": directory.build_new_merchants(resolved_df, store.now),
            "transaction_merchants": build_new_links(
                store, enriched_df.withColumnRenamed("status", "method")
            ),
            "llm_prompts": anti_join(
                _build_prompts(enriched_df, city),
                store.read("llm_prompts"),
                "transaction_id",
            ),
        },
        upsert={"enrichment_runs": run.completed(counts)},
        report=[counts_by(resolved_df, "status")],
    )


def resolve_on_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: DataFrame | str | None = None,
    dry_run: bool = False,
    city: str = HOME_CITY,
) -> DataFrame:
    """Resolve the given merchant names and link their transactions, skipping the rest of the backlog.

    `names` is a single name or a single-column DataFrame, and defaults to the names in `bank_alerts`. Only merchants
    stored before the run are matched, so a name's result does not depend on the rest of the batch. Transactions with
    unmatched names are appended to the prompt queue. Returns one row per distinct name.
    """
    store = Store.for_job(spark, source, output)
    if names is None:
        names = store.read("bank_alerts").select("merchant_text")
    elif isinstance(names, str):
        names = spark.range(1).select(lit(names))
    existing_merchants = store.read("merchants").selectExpr(
        "id AS merchant_id", "name AS merchant_name", "category", "city"
    )
    with nullcontext() if dry_run else logged_run(store) as run:
        resolved_df, pending_df = _resolve_names(
            store, names.toDF("raw_name").dropna().distinct()
        )
        if run:
            _publish_resolved_names(store, resolved_df, pending_df, city, run)
    existing_id_sql = (
        "if(status IN ('exact', 'fuzzy'), merchant_id, NULL) AS merchant_id"
    )
    results = lookup(
        resolved_df.selectExpr(*cascade.VERDICT_COLUMNS, existing_id_sql),
        existing_merchants,
        "merchant_id",
    )
    return results.join(
        pending_df.groupBy("raw_name").count(), "raw_name", "left"
    ).selectExpr(
        "raw_name AS request",
        *cascade.VERDICT_COLUMNS[1:],
        *existing_merchants.columns,
        "coalesce(count, 0) AS waiting_count",
    )


def search_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    city: str = HOME_CITY,
) -> DataFrame:
    """Write web search queries (name, category and city) for unmatched names that have not been searched yet."""
    store = Store.for_job(spark, source, output)
    searchable_df = _match_llm_queued(store).filter(
        length("cleaned_name") >= cascade.MIN_NAME_LENGTH
    )
    searched_keys = store.read("search_answers").select(
        name_key("query_text").alias("query_key")
    )
    unsearched_df = anti_join(
        searchable_df.withColumn("query_key", name_key("cleaned_name")),
        searched_keys,
        "query_key",
    )
    requests = (
        with_mapped_category(unsearched_df, store.read("rule_entries"))
        .groupBy(
            concat_ws(" ", "cleaned_name", "mapped_category", lit(city)).alias(
                "request"
            )
        )
        .agg(count("*").alias("transaction_count"))
    )
    store.publish("search_requests", replace={"search_requests": requests})
    return store.read("search_requests")


def llm_prompt_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    city: str = HOME_CITY,
) -> DataFrame:
    """Overwrite the prompt queue with one prompt per transaction that matching and search could not resolve."""
    store = Store.for_job(spark, source, output)
    prompts = _build_prompts(_match_llm_queued(store), city)
    store.publish("llm_prompt_queue", replace={"llm_prompts": prompts})
    return store.read("llm_prompts").select(*prompts.columns)


def _with_cached_answers(store: Store, df: DataFrame) -> DataFrame:
    """Add the cached `answer` from the journal, falling back to the latest successful recorded model call."""
    sources = {
        "journalled": journal.read_entries(
            store, "llm_answers", "transaction_id", "answer"
        ),
        "recorded": store.read("model_replies")
        .filter("error IS NULL")
        .withColumnRenamed("reply_id", "line_id"),
    }
    for name, responses in sources.items():
        latest_df = (
            responses.filter("answer IS NOT NULL")
            .groupBy("transaction_id")
            .agg(max_by("answer", "line_id"))
        )
        df = df.join(latest_df.toDF("transaction_id", name), "transaction_id", "left")
    return df.withColumn("answer", coalesce(*sources))


def llm_identify_businesses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: language_model.Model | str | None = None,
    tasks: int | None = None,
    calls_per_task: int = 8,
    prompts_per_commit: int = 100_000,
    city: str = HOME_CITY,
) -> DataFrame:
    """Use an LLM to identify the business name for each unmatched transaction.

    Responses cached in the `llm_answers` journal or the landed `model_replies` table are reused to avoid paying for
    them again. The remaining prompts are sent to `model`, a prompt-to-response function or a command (by default
    `spark.tallybrook.modelCommand`), using `tasks` tasks with `calls_per_task` concurrent calls each. New responses
    are committed to the journal in batches for `apply_llm_answers`; failed calls are retried in the next run.
    Returns each unmatched transaction with a status of identified, unknown or unanswered.
    """
    store = Store.for_job(spark, source, output)

    def commit_responses(df: DataFrame) -> None:
        responses = journal.assign_line_metadata(
            store, "llm_answers", df.filter("answer IS NOT NULL"), "transaction_id"
        )
        store.publish(
            "llm_identify_businesses.replies", append={"llm_answers": responses}
        )

    # A prompt is several times larger than its input columns, so build it only after joining and staging them.
    prompt_inputs = _match_llm_queued(store).select(
        *cascade.PASSTHROUGH_COLUMNS, "raw_name", "cleaned_name"
    )
    prompt_col = language_model.prompt(city)
    prompts = stage(_with_cached_answers(store, prompt_inputs)).withColumn(
        "prompt", prompt_col
    )
    commit_responses(prompts.filter("journalled IS NULL"))
    if model := model or spark.conf.get(MODEL_COMMAND_SETTING, None):
        model_fn = (
            language_model.command_model(model) if isinstance(model, str) else model
        )
        uncached_df = prompts.filter("answer IS NULL").drop("answer")
        num_batches = math.ceil(
            uncached_df.select("prompt").distinct().count() / prompts_per_commit
        )
        for batch_index in range(num_batches):
            batch_df = uncached_df.filter(
                f"pmod(xxhash64(prompt), {num_batches}) = {batch_index}"
            )
            commit_responses(
                language_model.with_model_answers(
                    batch_df, model_fn, tasks or parallelism(spark), calls_per_task
                )
            )
        prompts = _with_cached_answers(
            store, prompts.select(*prompt_inputs.columns)
        ).withColumn("prompt", prompt_col)
    status_sql = "if(answer IS NULL, 'unanswered', if(business_name IS NULL, 'unknown', 'identified'))"
    results = prompts.withColumn(
        "business_name", language_model.business_name("answer")
    ).selectExpr(
        "transaction_id",
        "raw_name",
        "prompt",
        "answer",
        "business_name",
        f"{status_sql} AS status",
    )
    store.publish("llm_identify_businesses", report=[counts_by(results, "status")])
    return results

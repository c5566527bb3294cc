"""Build language model prompts, call the model on the executors, and parse its responses."""

import logging
import shlex
import subprocess
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    format_string,
    length,
    lit,
    substring_index,
    upper,
    when,
)

from tallybrook.functions.text import has_text, trim
from tallybrook.operators.joins import lookup
from tallybrook.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

Model = Callable[[str], str | None]

NO_ANSWER = "UNKNOWN"
MODEL_CONFIDENCE = 0.7
MODEL_TIMEOUT_SECONDS = 30

PROMPT = f"""Which business made this charge on a bank statement? The account holder lives near %s.

Statement text: %s
Without processor prefixes: %s
Amount: %s
Category path: %s
Spending category: %s

Reply with only the business name. If the text does not reveal it, reply with only the word {NO_ANSWER}."""


def prompt(city: str) -> Column:
    """Build the prompt for an unresolved transaction. The result is deterministic and never null."""
    fields = [
        col("amount").cast("string"),
        array_join("category", " > "),
        col("personal_finance_category"),
    ]
    filled_fields = [coalesce(field, lit("not given")) for field in fields]
    return format_string(PROMPT, lit(city), "raw_name", "cleaned_name", *filled_fields)


def business_name(answer_col: str) -> Column:
    """Extract the unquoted name from the first line of a response, or null if the response is unusable."""
    first_line = trim(substring_index(trim(answer_col), "\n", 1))
    name = btrim(btrim(first_line, lit('"')), lit("'"))
    return when(
        (length(trim(answer_col)) >= 2) & ~upper(name).isin("", NO_ANSWER), name
    )


def parse_replies(answers: DataFrame) -> DataFrame:
    """Return the answers that have a transaction id, with the parsed `business_name`."""
    return answers.filter(has_text("transaction_id")).withColumn(
        "business_name", business_name("answer")
    )


def command_model(command: str, timeout: float = MODEL_TIMEOUT_SECONDS) -> Model:
    """Wrap a command that reads a prompt from stdin and writes its response to stdout as a `Model`.

    The command must be installed on the executors. A call that fails or times out returns None, so its
    transaction is retried in the next run.
    """
    arguments = shlex.split(command)

    def run_command(prompt_text: str) -> str | None:
        try:
            result = subprocess.run(
                arguments,
                input=prompt_text.encode(),
                capture_output=True,
                timeout=timeout,
                check=True,
            )
        except subprocess.SubprocessError:
            return None
        return result.stdout.decode(errors="replace")

    return run_command


def with_model_answers(
    df: DataFrame, model: Model, num_partitions: int, threads_per_task: int
) -> DataFrame:
    """Add the model's `answer` for each `prompt`. A call that raises is logged and returns null.

    Prompts are deduplicated first. Responses are materialized so that downstream steps neither repeat the
    costly calls nor see different results.
    """

    def call_model(prompt_text: str) -> str | None:
        try:
            return model(prompt_text)
        except Exception as error:
            logging.getLogger(__name__).warning("The model gave no reply: %r", error)
            return None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(call_model, batch["prompt"].to_pylist()))
                yield batch.append_column(
                    "answer", pa.array(responses, batch["prompt"].type)
                )

    prompts = df.select("prompt").distinct().repartition(num_partitions)
    return lookup(
        df,
        materialize(
            prompts.mapInArrow(process_batches, "prompt string, answer string")
        ),
        "prompt",
    )

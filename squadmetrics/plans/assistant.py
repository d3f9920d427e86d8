"""Answering product owners' questions with a caller-supplied language model.

For each question the prompt holds the context report with notes on reading
it, the columns of the sheets behind it, the question and how to answer. The
model is any Python callable ``prompt -> answer``; it runs on the executors in
Arrow batches (``mapInPandas``), one call per question, and a failing call
falls back to the team's summary report. ``mode`` says which path answered:
``model``, ``model_error``, ``no_model`` or ``no_data``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions.formatting import MISSING
from squadmetrics.plans.reports import questions_with_reports
from squadmetrics.session import checkpoint_dir
from squadmetrics.sources.schemas import ALL_ACTIVITY_DATASETS, DATASETS

# Columns that landing adds to every sheet.
LANDING_COLUMNS = ("team_id", "row_id", "loaded_at")

Model = Callable[[str], str]

# Notice given when the asking team has no activity in the period.
NO_DATA_NOTICE = "Não há registros da equipe no período escolhido; nada a analisar."

# How to read the report that build_prompts puts before the question.
READING_NOTES = (
    "Este relatório resume os registros de uma equipe em um único período. Cada bloco cobre um assunto. "
    f"Onde aparece {MISSING}, faltam registros para o cálculo; não leia como zero. "
    "Um percentual vale para o total citado no seu bloco, então só compare percentuais que tenham o mesmo total. "
    "Tempos somam apenas os registros com duração preenchida."
)
ANSWER_NOTES = (
    "Escreva a resposta em português, em no máximo três parágrafos curtos, e diga entre parênteses de qual bloco veio "
    "cada número. Se o relatório não tiver o dado pedido, diga isso e aponte a planilha em que ele seria anotado."
)


def _sheet_columns() -> str:
    """The columns that teams fill in, by sheet."""
    kept = {n: [f for f in DATASETS[n].raw_struct.fieldNames() if f not in LANDING_COLUMNS] for n in ALL_ACTIVITY_DATASETS}
    return "\n".join(["Planilhas e suas colunas:", *(f"{DATASETS[n].sheet}: {', '.join(columns)}" for n, columns in kept.items())])


ANSWER_SCHEMA = "question_id bigint, answer string, failed boolean"


def build_prompts(questions: DataFrame, bundle: Mapping[str, DataFrame]) -> DataFrame:
    """Routed questions with their prompt, the team's summary report and a has-data flag."""
    reports = questions_with_reports(questions, bundle)
    prompt = F.concat_ws(
        "\n\n",
        F.lit(READING_NOTES),
        F.col("report"),
        F.lit(_sheet_columns()),
        F.concat(F.lit("A equipe pergunta: "), F.col("question")),
        F.lit(ANSWER_NOTES),
    )
    return reports.select("question_id", "team_id", "question", prompt.alias("prompt"), "summary", "has_data")


def _call_model(model: Model):
    def run(batches):
        for pdf in batches:
            answers, failed = [], []
            for p in pdf["prompt"]:
                try:
                    out = model(p)
                    if not isinstance(out, str) or not out.strip():
                        raise ValueError("empty answer")
                    answers.append(out)
                    failed.append(False)
                except Exception:
                    answers.append(None)
                    failed.append(True)
            yield pd.DataFrame({"question_id": pdf["question_id"], "answer": answers, "failed": failed})

    return run


def model_input(prompts: DataFrame) -> DataFrame:
    """(question_id, prompt) of the questions the model answers, spread by question.

    The joins that build the prompts leave rows grouped by team, and one team
    may ask a large share of all questions; hashing on ``question_id`` gives
    every task a similar number of model calls.
    """
    has_data = F.coalesce(F.col("has_data"), F.lit(False))
    return prompts.where(has_data).select("question_id", "prompt").repartition("question_id")


def answer_questions(
    questions: DataFrame,
    bundle: Mapping[str, DataFrame],
    model: Model | None = None,
) -> DataFrame:
    """(question_id, team_id, prompt, answer, mode) for every routed question.

    Without a model every answer is the team's summary report. With one, the
    prompts and the model's answers are checkpointed to the shared checkpoint
    folder once computed, so re-reading the result never calls the model again.
    """
    base = build_prompts(questions, bundle)
    no_data = ~F.coalesce(F.col("has_data"), F.lit(False))

    if model is None:
        answer = F.when(no_data, F.lit(NO_DATA_NOTICE)).otherwise(F.col("summary"))
        mode = F.when(no_data, F.lit("no_data")).otherwise(F.lit("no_model"))
        return base.select("question_id", "team_id", "prompt", answer.alias("answer"), mode.alias("mode"))

    checkpoint_dir(questions.sparkSession)
    # The prompts are stored once so the report figures are not recomputed for the join below.
    base = base.checkpoint(eager=True)
    answered = model_input(base).mapInPandas(_call_model(model), ANSWER_SCHEMA).checkpoint(eager=True)
    joined = base.join(answered, on="question_id", how="left")
    failed = F.coalesce(F.col("failed"), F.lit(False))
    answer = (
        F.when(no_data, F.lit(NO_DATA_NOTICE)).when(failed, F.col("summary")).otherwise(F.col("answer"))
    )
    mode = F.when(no_data, F.lit("no_data")).when(failed, F.lit("model_error")).otherwise(F.lit("model"))
    return joined.select("question_id", "team_id", "prompt", answer.alias("answer"), mode.alias("mode"))

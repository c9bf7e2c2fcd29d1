"""One scale for users and exam questions.

A user of ability a answers a question of difficulty d right with probability
1 / (1 + exp(d - a)). Abilities and difficulties are those that make all answers
of a tenant most likely, less half the sum of their squares, which keeps users
with only right or only wrong answers within bounds.

Answers are counted once per user and question. Then abilities and difficulties
take turns: each moves by a Newton step on its own answers, in one join and one
aggregate over the counts. Two corrections per tenant keep the number of turns
near ten: all difficulties move together to where the squares are least, which
single steps approach slowly, and each turn is mixed with the one before it in
the proportion that leaves the least to do. All of it stays in tables; only the
largest step comes back to decide whether to go on.

Rows with an answer other than 0 or 1, or without a user, question or tenant,
don't count; repeated rows count as often as they stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from learnlytics.sinks.writers import stage
from learnlytics.sources.tables import read_table

LARGEST_LAST_STEP = 1e-6


def count_answers(answers: DataFrame) -> DataFrame:
    """Answers and right answers per tenant, user and question."""
    known = answers.where("question_answer in (0, 1) and userid is not null and questionid is not null and dn is not null")
    return known.groupBy("dn", "userid", "questionid").agg(F.count("*").alias("answers"), F.sum("question_answer").alias("right_answers"))


def _newton_step(rows: DataFrame, keys: Sequence[str], value: str, sign: int) -> DataFrame:
    """Move ``value`` towards its best value for the answers in ``rows``; the step is damped so that it never leads away."""
    chance = 1 / (1 + F.exp(F.col("difficulty") - F.col("ability")))
    surplus = F.sum(sign * (F.col("right_answers") - F.col("answers") * chance))
    bend = F.sum(F.col("answers") * chance * (1 - chance))
    found = rows.groupBy(*keys).agg(surplus.alias("surplus"), bend.alias("bend"))
    step = (F.col("surplus") - F.col(value)) / (F.col("bend") + 1)
    return found.withColumn("step", F.signum(step) * F.log1p(F.abs(step))).drop("surplus", "bend")


def _mixed_difficulties(users: DataFrame, stepped: DataFrame) -> DataFrame:
    """Difficulties after the common shift of each tenant and the mix with the turn before."""
    largest = F.max(F.abs("step")).alias("largest")
    of_users = users.groupBy("dn").agg(F.sum("value").alias("abilities"), F.count("*").alias("users"), largest)
    reached = F.col("value") + F.col("step")
    of_questions = stepped.groupBy("dn").agg(F.sum(reached).alias("difficulties"), F.count("*").alias("questions"), largest.alias("largest_here"))
    shift = -(F.col("abilities") + F.col("difficulties")) / (F.col("users") + F.col("questions"))
    shifts = of_users.join(of_questions, "dn").select("dn", shift.alias("shift"), F.greatest("largest", "largest_here").alias("largest"))
    rows = stepped.join(shifts, "dn").withColumn("step", F.col("step") + F.col("shift"))
    change = F.col("step") - F.col("last_step")
    share = F.when(F.max("largest") < 1, F.try_divide(F.sum(F.col("step") * change), F.sum(change * change)))
    rows = rows.join(rows.groupBy("dn").agg(F.coalesce(share, F.lit(0.0)).alias("share")), "dn")
    before = F.coalesce(F.col("last_value") + F.col("last_step"), F.lit(0.0))
    difficulty = (reached - F.col("share") * (reached - before)).alias("difficulty")
    return rows.select("dn", F.col("id").alias("questionid"), difficulty, F.col("value").alias("last_value"), F.col("step").alias("last_step"))


def fit_scale(counts: DataFrame, last_step: float = LARGEST_LAST_STEP) -> tuple[DataFrame, DataFrame]:
    """Abilities (dn, userid, ability) and difficulties (dn, questionid, difficulty) of counted answers.

    Every turn is one job that writes both; the mix of the turn before is part of it.
    """
    nothing = F.lit(None).cast("double")
    users = counts.select("dn", "userid").distinct().withColumn("ability", F.lit(0.0))
    questions = counts.select("dn", "questionid").distinct().select("*", F.lit(0.0).alias("difficulty"), nothing.alias("last_value"), nothing.alias("last_step"))
    while True:
        known = counts.join(questions, ["dn", "questionid"])
        moved = _newton_step(known.join(users, ["dn", "userid"]), ["dn", "userid", "ability"], "ability", 1)
        moved = moved.select("dn", "userid", (F.col("ability") + F.col("step")).alias("ability"), "step")
        stepped = _newton_step(known.join(moved.drop("step"), ["dn", "userid"]), ["dn", *questions.columns[1:]], "difficulty", -1)
        turn = moved.select(F.lit(True).alias("user"), "dn", F.col("userid").alias("id"), F.col("ability").alias("value"), "step", nothing.alias("last_value"), nothing.alias("last_step"))
        turn = turn.union(stepped.select(F.lit(False), "dn", "questionid", "difficulty", "step", "last_value", "last_step"))
        steps = Observation()
        turn = stage(turn.observe(steps, F.max(F.abs("step")).alias("largest")), "difficulty_scale")
        users, stepped, largest = turn.where("user"), turn.where("not user"), steps.get["largest"]
        if largest is None or largest < last_step:
            difficulties = stepped.select("dn", F.col("id").alias("questionid"), (F.col("value") + F.col("step")).alias("difficulty"))
            return users.select("dn", F.col("id").alias("userid"), F.col("value").alias("ability")), difficulties
        questions = _mixed_difficulties(users, stepped)
        users = users.select("dn", F.col("id").alias("userid"), F.col("value").alias("ability"))


def difficulty_scale(answers: DataFrame) -> DataFrame:
    """One row per user and per question of each tenant, with its level between 0 and 1.

    A user's level is the chance of a right answer to a question of difficulty 0,
    a question's that of a user of ability 0 to answer it right.
    """
    counts = stage(count_answers(answers), "answer_counts")
    users, questions = fit_scale(counts)

    def report(kind: str, key: str, values: DataFrame, against: Column) -> DataFrame:
        totals = counts.groupBy("dn", key).agg(F.sum("answers").alias("answers"), F.sum("right_answers").alias("right_answers"))
        level = (1 / (1 + F.exp(against))).alias("level")
        return totals.join(values, ["dn", key]).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "dn", "answers", "right_answers", level)

    return report("user", "userid", users, -F.col("ability")).union(report("question", "questionid", questions, F.col("difficulty")))


def question_difficulty_scale(spark: SparkSession, base: str) -> DataFrame:
    """Levels of all users and exam questions, comparable within each tenant."""
    return difficulty_scale(read_table(spark, base, "paper_answers"))

"""Predicting match outcomes from what was known before kickoff."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.numbers import digit_count, percentage
from pitchside.plans.current import result_letter, team_match_results
from pitchside.plans.results import rest_days

LS = ["league", "season_start_year"]
LABELS = ["H", "D", "A"]
PREDICTIONS = (
    "match_id string, league string, season_start_year int, actual string, predicted string, "
    "p_home_win double, p_draw double, p_away_win double, correct boolean"
)
RECORD = ["played", "points", "goals_for", "goals_against", "shots_on_goal", "ball_control"]


def prematch_features(current: DataFrame) -> DataFrame:
    """The outcome of every current match with a kickoff, and both teams' records before it.

    A record covers the team's matches of the same league season that kicked
    off strictly earlier: their number and the means per match of points, goals
    and known statistics, null where there is none. ``rest_days`` counts from
    the team's previous match in any competition.
    """
    def side(name, team, stats, scored, conceded):
        return F.struct(
            F.lit(name).alias("side"), F.col(team).alias("team"), F.when(F.size("local") > 0, F.col(stats)).alias("stats"),
            F.col(scored).alias("goals_for"), F.col(conceded).alias("goals_against"))

    sides = current.where(F.col("date").isNotNull()).select(
        F.col("id").alias("match_id"), *LS, F.col("date").alias("kickoff"), F.inline(F.array(
            side("home", "team_home", "local", "goals_home", "goals_away"),
            side("away", "team_away", "away", "goals_away", "goals_home"))))
    result = result_letter(F.col("goals_for"), F.col("goals_against"))
    statistic = lambda name: F.try_element_at(F.col("stats"), F.lit(name))
    played = sides.select(
        "match_id", "side", *LS, "kickoff", "team", "goals_for", "goals_against", result.alias("result"),
        F.when(result == "W", 3).when(result == "D", 1).otherwise(0).alias("points"),
        digit_count(statistic("shots_on_goal")).alias("shots_on_goal"), percentage(statistic("ball_control")).alias("ball_control"))
    earlier = Window.partitionBy(*LS, "team").orderBy(F.unix_micros("kickoff")).rangeBetween(Window.unboundedPreceding, -1)
    records = played.select(
        "match_id", "side", *LS, "kickoff", "team", "result",
        F.count(F.lit(1)).over(earlier).alias("played"), *[F.avg(c).over(earlier).alias(c) for c in RECORD[1:]])
    rest = rest_days(team_match_results(current)).select("match_id", "side", "rest_days")
    columns = [*RECORD, "rest_days"]
    of = lambda name: F.max(F.when(F.col("side") == name, F.struct("team", "result", *columns))).alias(name)
    matches = records.join(rest, ["match_id", "side"]).groupBy("match_id", *LS, "kickoff").agg(of("home"), of("away"))
    letter = F.col("home.result")
    return matches.select(
        "match_id", *LS, "kickoff", F.col("home.team").alias("team_home"), F.col("away.team").alias("team_away"),
        F.when(letter == "W", "H").when(letter == "D", "D").otherwise("A").alias("outcome"),
        *[F.col(f"{name}.{c}").alias(f"{name}_{c}") for name in ("home", "away") for c in columns])


def match_outcome_model(features: DataFrame, held_out_seasons: int = 3, settled_after: float = 5.0) -> DataFrame:
    """Predictions for matches of the last ``held_out_seasons`` seasons from a model trained on earlier ones.

    ``features`` come from ``prematch_features``. Each side counts with its form
    (mean points so far) and a rating: its mean goal difference, drawn towards
    zero until it has played well over ``settled_after`` matches. Columns:
    match_id, league, season_start_year, actual, predicted, p_home_win, p_draw,
    p_away_win, and correct. Without earlier seasons there is nothing to learn
    from, and no prediction.
    """
    inputs = []
    for name in ("home", "away"):
        count = F.col(f"{name}_played")
        rating = (F.col(f"{name}_goals_for") - F.col(f"{name}_goals_against")) * count / (count + settled_after)
        inputs += [F.coalesce(f"{name}_points", F.lit(0.0)).alias(f"{name}_form"), F.coalesce(rating, F.lit(0.0)).alias(f"{name}_rating")]
    rows = features.where(F.col("season_start_year").isNotNull()).select(
        "match_id", *LS, (F.array_position(F.array(*map(F.lit, LABELS)), F.col("outcome")) - 1.0).alias("label"), *inputs)
    last = rows.agg(F.max("season_start_year")).first()[0]
    cutoff = (last or 0) - held_out_seasons
    learned = rows.where(F.col("season_start_year") <= cutoff)
    if learned.isEmpty():
        return features.sparkSession.createDataFrame([], PREDICTIONS)
    assembler = VectorAssembler(inputCols=["home_form", "home_rating", "away_form", "away_rating"], outputCol="features")
    regression = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, regression]).fit(learned)
    scored = model.transform(rows.where(F.col("season_start_year") > cutoff)).withColumn("p", vector_to_array("probability"))
    letter = lambda c: F.element_at(F.array(*map(F.lit, LABELS)), F.col(c).cast("int") + 1)
    return scored.select(
        "match_id", *LS, letter("label").alias("actual"), letter("prediction").alias("predicted"),
        F.col("p")[0].alias("p_home_win"), F.col("p")[1].alias("p_draw"), F.col("p")[2].alias("p_away_win"),
        (F.col("label") == F.col("prediction")).alias("correct"))

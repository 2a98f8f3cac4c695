"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables.

Every job reads whole tables (``match_feed``, ``match_updates``, ``leagues``,
``feed_lines``) from the folder and returns a lazy DataFrame; nothing is
collected. The table-level transforms they compose live in
``pitchside.operators`` and ``pitchside.plans``.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import cleaning, keys, records
from pitchside.plans import current as cur
from pitchside.plans import matches, quality, results, statistics
from pitchside.schema import NATURAL_KEY
from pitchside.sources import tables


def _feed(spark, folder):
    return tables.match_feed(spark, folder)


def _store(spark, df, name, folder):
    """Overwrite table ``name`` (for this input folder) in the shared folder and return it as stored."""
    from pitchside.session import input_tag, shared_dir

    path = shared_dir(spark, "tables", name, input_tag(folder))
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _current(spark, folder, last_column=None, **kw):
    latest = records.latest_match_records(_feed(spark, folder), last_column)
    return matches.prepare_matches(latest, distinct_rows=True, **kw)


# --- cleaning -------------------------------------------------------------------------------

def prepare_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed and write the cleaned matches table (overwritten on rerun)."""
    return _store(spark, matches.prepare_matches(_feed(spark, folder)), "matches", folder)


def team_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per side of every match with home statistics, thirteen text columns."""
    return matches.team_stats(matches.prepare_matches(_feed(spark, folder)))


def match_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """The general-info view of the cleaned matches (all three views are the cleaned table)."""
    return matches.match_views(matches.prepare_matches(_feed(spark, folder)))["general_info"]


def cast_goals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores as integers next to their raw text; unreadable scores are null."""
    return cleaning.cast_goals(_feed(spark, folder))


def parse_kickoff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw date and time with the kickoff timestamp they give (UTC wall clock)."""
    return cleaning.parse_kickoff(_feed(spark, folder))


def wrap_json_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw players and events, each wrapped undecoded in a one-field JSON object."""
    return cleaning.wrap_json_columns(_feed(spark, folder))


def split_season_job(spark: SparkSession, folder: str) -> DataFrame:
    """Season text split by position into league, start year and end year."""
    return cleaning.split_season(_feed(spark, folder))


def repair_json_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away payloads next to their quote-repaired texts."""
    return cleaning.repair_json_columns(_feed(spark, folder))


def validate_json_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired payloads and their validated form: the text itself or '{}'."""
    return cleaning.validate_json_columns(_feed(spark, folder))


def parse_stat_maps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payloads and their decoded string maps (empty when missing or rejected)."""
    return cleaning.parse_stat_maps(_feed(spark, folder))


def matchday_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest readable kickoff and row count per exact (season, matchday) pair."""
    return cleaning.matchday_dates(_feed(spark, folder))


def impute_kickoff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kickoff of rows with season and matchday, missing ones filled from their matchday."""
    return cleaning.impute_kickoff(_feed(spark, folder))


def assign_match_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """All input columns plus ``id``."""
    return keys.assign_match_id(_feed(spark, folder))


def filter_home_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned matches whose home statistics map has at least one key; only these feed team statistics."""
    from pyspark.sql import functions as F

    m = matches.prepare_matches(_feed(spark, folder))
    return m.where(F.size("local") > 0).select("id", "team_home", "team_away", "local", "away")


def unpivot_sides_job(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away rows of every match whose home map has a key."""
    return matches.unpivot_sides(matches.prepare_matches(_feed(spark, folder)))


def widen_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics map to thirteen text columns; payload 'match_id'/'team' keys override the real ones."""
    return matches.widen_stats(matches.unpivot_sides(matches.prepare_matches(_feed(spark, folder))))


# --- current records ------------------------------------------------------------------------

def latest_match_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently received version of every match, unchanged."""
    return records.latest_match_records(_feed(spark, folder))


def apply_match_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge corrections into current records; write the merged table, the set-aside corrections and their counts by op.

    All tables are overwritten, so rerunning the same corrections changes nothing.
    """
    updates = tables.match_updates(spark, folder)
    rejected = _store(spark, records.rejected_updates(updates), "rejected_updates", folder)
    _store(spark, rejected.groupBy("op").count(), "rejected_update_counts", folder)
    latest = records.latest_match_records(_feed(spark, folder))
    return _store(spark, records.apply_match_updates(latest, updates), "merged_matches", folder)


def match_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of every match over re-sends and corrections."""
    history = records.match_version_history(_feed(spark, folder), tables.match_updates(spark, folder))
    return _store(spark, history, "match_history", folder)


def dedupe_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct feed row (nulls equal, exact text) with its number of ``copies``."""
    return records.dedupe_feed_rows(_feed(spark, folder))


def team_match_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per current match, one from each team's point of view."""
    return cur.team_match_results(_current(spark, folder))


# --- results --------------------------------------------------------------------------------

def _results(spark, folder, last_column=None):
    return cur.team_match_results(_current(spark, folder, last_column))


def _home(spark, folder, last_column=None):
    return cur.home_results(_current(spark, folder, last_column))


#: Last column that results need; ids, which cover all columns, must not be used with it.
SCORES = "goals_away"


def league_standings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's league table line and position per league season (ties share, then skip)."""
    return results.league_standings(_results(spark, folder, SCORES))


def standings_by_matchday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative record and position of each team after every numbered matchday it played."""
    return results.standings_by_matchday(_results(spark, folder, SCORES))


def home_away_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Games, points and goals of each team at home and away per league season."""
    return results.home_away_split(_results(spark, folder, SCORES))


def head_to_head_job(spark: SparkSession, folder: str) -> DataFrame:
    """Meetings of every unordered pair of distinct teams over all leagues and seasons."""
    return results.head_to_head(_home(spark, folder, SCORES))


def home_advantage_by_league_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of home wins, draws and away wins and mean goals per side, per league season."""
    return results.home_advantage_by_league(_home(spark, folder, SCORES))


def scoreline_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each final score occurs per league, with its share of the league's matches."""
    return results.scoreline_frequency(_home(spark, folder, SCORES))


def season_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, goals, teams, matches with statistics and kickoff span per league season."""
    return results.season_summary(_current(spark, folder))


def team_form_last5_job(spark: SparkSession, folder: str) -> DataFrame:
    """Letters and points of each team's previous five matches in the same league season."""
    return results.team_form_last5(_results(spark, folder))


def unbeaten_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Longest unbeaten and winning runs, and the unbeaten run at the end, per team and league season."""
    return results.unbeaten_streaks(_results(spark, folder))


def clean_sheets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matches without conceding and without scoring per team and league season."""
    return results.clean_sheets(_results(spark, folder, SCORES))


def biggest_wins_top10_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` most one-sided matches of every league, ties at the cut included."""
    return results.biggest_wins_top10(_home(spark, folder))


def rest_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each team's previous match in any competition."""
    return results.rest_days(_results(spark, folder))


def points_per_game_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Points per game per team, league and season, with the change from the previous season."""
    return results.points_per_game_trend(results.league_standings(_results(spark, folder, SCORES)))


def tier_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's division tier per season against its tier the season before."""
    return results.tier_movement(_results(spark, folder, SCORES), tables.leagues(spark, folder))


def league_country_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current matches per country and tier of their league (matches of unlisted leagues left out)."""
    return results.league_country_summary(_current(spark, folder, SCORES), tables.leagues(spark, folder))


def unknown_league_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """League codes of current matches that the league list lacks."""
    return results.unknown_league_codes(_current(spark, folder, SCORES), tables.leagues(spark, folder))


def kickoff_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per league, weekday and kickoff hour (UTC)."""
    return results.kickoff_hour_profile(_current(spark, folder, SCORES))


def matchday_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, kickoff span and imputed/unknown kickoffs of every matchday of every league season."""
    return results.matchday_calendar(_current(spark, folder, SCORES, with_own_kickoff=True))


def round_robin_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Teams, matches, and missing or repeated home-away pairings per league season."""
    return results.round_robin_check(_current(spark, folder))


def team_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every team seen in each league with match count, season span and kickoff span."""
    return results.team_directory(_current(spark, folder, SCORES))


# --- statistics -----------------------------------------------------------------------------

def _sides(spark, folder):
    return statistics.stat_sides(_current(spark, folder))


def team_season_stat_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of each team's statistics per league season."""
    return statistics.team_season_stat_totals(_sides(spark, folder))


def possession_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, lowest and highest ball control per team and league season."""
    return statistics.possession_profile(_sides(spark, folder))


def shot_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per shot and share of shots on target per team and league season."""
    return statistics.shot_conversion(_sides(spark, folder))


def discipline_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fouls and cards per team and league season, with cards per match."""
    return statistics.discipline_table(_sides(spark, folder))


def stats_by_result_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average statistics of winning, drawing and losing sides per league."""
    return statistics.stats_by_result(_sides(spark, folder))


def stat_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of goals with shots on goal and with corners per league."""
    return statistics.stat_correlations(_sides(spark, folder))


def enriched_team_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Team statistics rows of current matches with league, season, kickoff, side, score and result."""
    return statistics.enriched_team_stats(_current(spark, folder))


# --- quality --------------------------------------------------------------------------------

def quarantine_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine (rows with reasons) and the rows passed on to cleaning; return the quarantine."""
    feed = _feed(spark, folder)
    _store(spark, quality.fit_for_cleaning(feed), "to_clean", folder)
    return _store(spark, quality.quarantine_feed_rows(feed), "quarantine", folder)


def feed_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and rows per problem reason for every season text."""
    return quality.feed_quality_report(_feed(spark, folder))


def feed_file_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records, repeats, distinct matches, problem rows and arrival span per delivered file."""
    return quality.feed_file_summary(_feed(spark, folder))


def season_format_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Season texts that break the league-startYear-endYear form, with the problem and row count."""
    return quality.season_format_anomalies(_feed(spark, folder))


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """How late records arrive after kickoff per league season; records over ``late_days`` are late."""
    return quality.late_arrival_report(_feed(spark, folder))


def arrival_lag_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag in hours per league."""
    return quality.arrival_lag_quantiles(_feed(spark, folder))


def payload_rejection_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads per side that are missing, rejected, accepted empty or accepted with values."""
    return quality.payload_rejection_summary(_feed(spark, folder))


def payload_key_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistic names per side with how often they appear, are null, and their distinct values."""
    return quality.payload_key_inventory(_feed(spark, folder))


def team_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normal name forms written in two or more raw ways, with the variants and occurrences."""
    return quality.team_name_variants(_feed(spark, folder))


def unify_team_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current match records under one spelling per club; also writes the table of names and spellings."""
    feed = _feed(spark, folder)
    return quality.unify_team_names(feed, _store(spark, quality.club_spellings(feed), "club_spellings", folder))


def heavy_hitter_teams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Team names making up at least ``share`` of all team-name occurrences, with their counts."""
    return quality.heavy_hitter_teams(_feed(spark, folder))


def approx_distinct_teams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact matches and a HyperLogLog++ estimate of distinct team names per league."""
    return quality.approx_distinct_teams(_current(spark, folder))


def similar_team_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different team names in one league within two edits (Levenshtein over code points)."""
    return quality.similar_team_names(_current(spark, folder))


# --- feed files -----------------------------------------------------------------------------

def read_matches_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-string match records of the data lines, bound by each file's header; malformed lines are written aside."""
    from pitchside.sources.feed_csv import malformed_lines, read_matches_csv

    lines = tables.feed_lines(spark, folder)
    _store(spark, malformed_lines(lines), "malformed_lines", folder)
    return read_matches_csv(lines)


def load_csv_path_job(spark: SparkSession, path: str) -> DataFrame:
    """Clean the match CSV files at ``path``, a file or a folder, and write the matches table; malformed lines are written aside."""
    from pitchside.plans.batch import load_matches
    from pitchside.session import stored_for_now
    from pitchside.sources.feed_csv import lines_from_path, malformed_lines, split_lines

    # by kind, so that each table made of the lines reads only its own
    with stored_for_now(spark, split_lines(lines_from_path(spark, path)), "split_lines", "kind") as split:
        _store(spark, malformed_lines(split), "malformed_lines", path)
        return _store(spark, load_matches(split), "loaded_matches", path)


def feed_file_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: header, missing and extra columns, and counts of each kind of later line.

    Files to reject, whose header lacks a match column, and malformed lines are
    written to tables of their own.
    """
    from pitchside.sources.feed_csv import feed_file_validation, malformed_lines

    lines = tables.feed_lines(spark, folder)
    _store(spark, malformed_lines(lines), "malformed_lines", folder)
    report = _store(spark, feed_file_validation(lines), "feed_file_validation", folder)
    _store(spark, report.where("size(missing_columns) > 0"), "rejected_files", folder)
    return report


def process_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch feed job on the feed lines and return its team statistics table."""
    from pitchside.plans.batch import process_feed
    from pitchside.session import input_tag, shared_dir

    out = shared_dir(spark, "process_feed", input_tag(folder))
    return process_feed(spark, tables.feed_lines(spark, folder), out)["team_stats"]


# --- streams --------------------------------------------------------------------------------

def _stream_paths(spark, name, folder):
    from pitchside.session import input_tag, shared_dir
    from pitchside.streaming.feed_streams import StreamPaths

    return StreamPaths(shared_dir(spark, "streams", name, input_tag(folder)))


def _stream_job(name):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        from pitchside.streaming import feed_streams

        return getattr(feed_streams, name)(spark, folder, _stream_paths(spark, name, folder))

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Run the ``{name}`` stream over everything that has arrived and return its table."
    return job


stream_team_stats_job = _stream_job("stream_team_stats")
stream_prepare_matches_job = _stream_job("stream_prepare_matches")
stream_league_standings_job = _stream_job("stream_league_standings")
stream_dedupe_feed_job = _stream_job("stream_dedupe_feed")
stream_apply_updates_job = _stream_job("stream_apply_updates")
stream_quarantine_job = _stream_job("stream_quarantine")
stream_arrival_counts_job = _stream_job("stream_arrival_counts")
stream_kickoff_windows_watermarked_job = _stream_job("stream_kickoff_windows_watermarked")
stream_idle_clubs_job = _stream_job("stream_idle_clubs")


# --- ratings, graphs and models -------------------------------------------------------------

def _played(spark, folder):
    """Home rows of current matches between two different named teams."""
    from pyspark.sql import functions as F

    home = _home(spark, folder)
    return home.where(
        F.col("team_home").isNotNull() & F.col("team_away").isNotNull() & (F.col("team_home") != F.col("team_away"))
    )


def team_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the who-played-whom graph of current matches, named by their least team."""
    from pyspark.sql import functions as F

    from pitchside.operators.graphs import connected_components

    cur_rows = _current(spark, folder)
    edges = cur_rows.select(F.col("team_home").alias("src"), F.col("team_away").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    loners = cur_rows.select(F.explode(F.array("team_home", "team_away")).alias("t")).where(F.col("t").isNotNull())
    edges = edges.union(loners.select(F.col("t").alias("src"), F.col("t").alias("dst")))
    comps = connected_components(edges)
    return comps.select(F.col("node").alias("team"), "component", "component_size")


def team_strength_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of teams on the results graph, where losers pass weight to winners (draws half each way)."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pitchside.operators.graphs import pagerank
    from pitchside.operators.ranks import number_rows

    m = _played(spark, folder)
    edges = m.select(F.inline(
        F.when(F.col("goals_home") > F.col("goals_away"),
               F.array(F.struct(F.col("team_away").alias("src"), F.col("team_home").alias("dst"), F.lit(1.0).alias("weight"))))
        .when(F.col("goals_home") < F.col("goals_away"),
              F.array(F.struct(F.col("team_home").alias("src"), F.col("team_away").alias("dst"), F.lit(1.0).alias("weight"))))
        .otherwise(F.array(
            F.struct(F.col("team_home").alias("src"), F.col("team_away").alias("dst"), F.lit(0.5).alias("weight")),
            F.struct(F.col("team_away").alias("src"), F.col("team_home").alias("dst"), F.lit(0.5).alias("weight")),
        ))
    ))
    numbered = number_rows(pagerank(edges), F.desc("score"), name="place")
    return numbered.select(
        F.col("node").alias("team"), "score",
        F.min("place").over(Window.partitionBy("score")).cast("int").alias("rank"),
    )


def elo_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final rating, matches played and last kickoff per team."""
    from pyspark.sql import functions as F

    from pitchside.operators.graphs import connected_components
    from pitchside.operators.ratings import elo_ratings

    m = _played(spark, folder).where(F.col("kickoff").isNotNull())
    comps = connected_components(m.select(F.col("team_home").alias("src"), F.col("team_away").alias("dst")))
    return elo_ratings(m, comps.select("node", "component"))


def goals_poisson_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attack, defence, intercept and home advantage per league season and team (null when no maximum)."""
    from pitchside.operators.models import goals_poisson_model

    return goals_poisson_model(_home(spark, folder, SCORES))


def prematch_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every current match with both teams' records from earlier matches only."""
    from pitchside.plans.outcomes import prematch_features

    return prematch_features(_current(spark, folder))


def match_outcome_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for matches of the last ``held_out_seasons`` seasons from a model trained on earlier ones."""
    from pitchside.plans.outcomes import match_outcome_model

    # training reads the features several times
    return match_outcome_model(_store(spark, prematch_features_job(spark, folder), "prematch_features", folder))


# --- lineups, events, samples, ingestion -----------------------------------------------------

def _current_raw(spark, folder, last_column=None):
    """Current matches with season and matchday, raw players and events texts, league and start year.

    With ``last_column`` the columns after it are null, and ids only tell these matches apart.
    """
    from pyspark.sql import functions as F

    from pitchside.functions.numbers import integer_part
    from pitchside.functions.seasons import season_parts

    latest = records.latest_match_records(_feed(spark, folder), last_column).where(
        F.col("season").isNotNull() & F.col("competition_day").isNotNull()
    )
    league, start, _ = season_parts(F.col("season"))
    goals = [F.coalesce(integer_part(F.col(c)), F.lit(0)).alias(c) for c in ("goals_home", "goals_away")]
    return keys.assign_match_id(latest, distinct_rows=True).select(
        F.col("id").alias("match_id"), *NATURAL_KEY, league.alias("league"), start.alias("season_start_year"), *goals, "players", "events")


def player_appearances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current matches each player name appears in, per league season."""
    from pitchside.plans.events import player_appearances

    return player_appearances(_current_raw(spark, folder))


def substitution_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes each player spent on the pitch per league season, from lineups and substitutions."""
    from pitchside.plans.events import substitution_minutes

    return substitution_minutes(_current_raw(spark, folder, "players"), tables.read_table(spark, folder, "substitutions"))


def goal_minute_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per league and quarter-hour of the match from the event lists of current matches."""
    from pitchside.plans.events import goal_minute_profile

    return goal_minute_profile(_current_raw(spark, folder))


def stratified_match_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each current match kept independently with probability ``fraction``."""
    from pitchside.plans.events import stratified_match_sample

    return stratified_match_sample(_current(spark, folder))


def incremental_feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the feed's files that are new since the last run and return the ingested table."""
    from pitchside.plans.ingest import FeedIngest
    from pitchside.session import input_tag, shared_dir

    ingest = FeedIngest(spark, shared_dir(spark, "ingest", input_tag(folder)))
    ingest.ingest(_feed(spark, folder))
    return ingest.matches()


def top_scorers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per player and league season from the event lists, ranked within the league season."""
    from pitchside.plans.events import top_scorers

    return top_scorers(_current_raw(spark, folder))


def player_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow and red cards per player and league season from the event lists."""
    from pitchside.plans.events import player_cards

    return player_cards(_current_raw(spark, folder))


def match_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event of current matches with the score after it; unreadable lists go to their own table."""
    from pitchside.plans import events

    decoded = _store(spark, events.decoded_events(_current_raw(spark, folder)), "decoded_events", folder)
    _store(spark, events.rejected_events(decoded), "rejected_events", folder)
    return events.match_events(decoded)


def player_impact_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the goal difference moves with each player's minutes, given everyone else on the pitch."""
    from pitchside.plans.players import player_impact_ratings

    return player_impact_ratings(_current_raw(spark, folder), tables.read_table(spark, folder, "substitutions"))


def title_race_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected final points and title chance of every team, seen from the middle of the season."""
    from pitchside.plans.forecasts import title_race_forecast

    return title_race_forecast(_home(spark, folder, SCORES))


def standings_as_known_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every league table as it stood at each month's end, from the records known by then."""
    from pitchside.plans.as_known import standings_as_known

    return standings_as_known(match_version_history_job(spark, folder))


def form_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's matches divided into stretches of steady form, to find when it changed lastingly."""
    from pitchside.plans.form import form_breaks

    return form_breaks(_results(spark, folder, SCORES))


def in_play_chances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Win, draw and loss chances by minute and lead, from how earlier matches ended."""
    from pitchside.plans.events import in_play_chances

    return in_play_chances(_current_raw(spark, folder))

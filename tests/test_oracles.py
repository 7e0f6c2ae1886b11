"""Every query with reference SQL returns exactly the rows DuckDB computes from the same raw tables.

Run at the smallest scale and on the deliberately dirty copy of the tables
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from pitwall.plans import (
    careers,
    dominance,
    features,
    incremental,
    laps,
    marts,
    network,
    operations,
    overtakes,
    pits,
    quality,
    qualifying,
    seasons,
    standings,
)

CASES = {
    "overtakes_per_race": (overtakes.run_overtakes_per_race, overtakes.OVERTAKES_PER_RACE_SQL),
    "prerace_features": (features.run_prerace_features, features.PRERACE_FEATURES_SQL),
    "pit_time_loss": (pits.run_pit_time_loss, pits.PIT_TIME_LOSS_SQL),
    "standings_restatement": (seasons.run_standings_restatement, seasons.STANDINGS_RESTATEMENT_SQL),
    "results_lap_reconciliation": (quality.run_results_lap_reconciliation, quality.RESULTS_LAP_RECONCILIATION_SQL),
    "calculated_race_results": (marts.calculated_race_results_from_raw, marts.CALCULATED_RACE_RESULTS_SQL),
    "race_results": (marts.race_results_from_raw, marts.RACE_RESULTS_SQL),
    "calculated_results_newest_first": (
        dominance.run_calculated_results_newest_first,
        dominance.CALCULATED_RESULTS_NEWEST_FIRST_SQL,
    ),
    "dominant_teams_ranking": (dominance.run_dominant_teams_ranking, dominance.DOMINANT_TEAMS_RANKING_SQL),
    "dominant_teams_trend": (dominance.run_dominant_teams_trend, dominance.DOMINANT_TEAMS_TREND_SQL),
    "dominant_drivers_ranking": (dominance.run_dominant_drivers_ranking, dominance.DOMINANT_DRIVERS_RANKING_SQL),
    "dominant_drivers_trend": (dominance.run_dominant_drivers_trend, dominance.DOMINANT_DRIVERS_TREND_SQL),
    "driver_standings": (standings.run_driver_standings, standings.DRIVER_STANDINGS_SQL),
    "constructor_standings": (standings.run_constructor_standings, standings.CONSTRUCTOR_STANDINGS_SQL),
    "driver_career_summary": (careers.run_driver_career_summary, careers.DRIVER_CAREER_SUMMARY_SQL),
    "constructor_career_summary": (careers.run_constructor_career_summary, careers.CONSTRUCTOR_CAREER_SUMMARY_SQL),
    "nationality_by_decade": (careers.run_nationality_by_decade, careers.NATIONALITY_BY_DECADE_SQL),
    "starter_age_by_season": (careers.run_starter_age_by_season, careers.STARTER_AGE_BY_SEASON_SQL),
    "youngest_winners": (careers.run_youngest_winners, careers.YOUNGEST_WINNERS_SQL),
    "win_streaks": (careers.run_win_streaks, careers.WIN_STREAKS_SQL),
    "circuit_winners": (careers.run_circuit_winners, careers.CIRCUIT_WINNERS_SQL),
    "positions_gained": (careers.run_positions_gained, careers.POSITIONS_GAINED_SQL),
    "driver_head_to_head": (careers.run_driver_head_to_head, careers.DRIVER_HEAD_TO_HEAD_SQL),
    "teammate_head_to_head": (careers.run_teammate_head_to_head, careers.TEAMMATE_HEAD_TO_HEAD_SQL),
    "constructor_head_to_head": (careers.run_constructor_head_to_head, careers.CONSTRUCTOR_HEAD_TO_HEAD_SQL),
    "pit_stop_position_changes": (pits.run_pit_stop_position_changes, pits.PIT_STOP_POSITION_CHANGES_SQL),
    "driver_standings_current": (incremental.run_driver_standings_current, seasons.DRIVER_STANDINGS_CURRENT_SQL),
    "constructor_standings_current": (
        incremental.run_constructor_standings_current,
        seasons.CONSTRUCTOR_STANDINGS_CURRENT_SQL,
    ),
    "points_progression": (seasons.run_points_progression, seasons.POINTS_PROGRESSION_SQL),
    "rescored_standings": (seasons.run_rescored_standings, seasons.RESCORED_STANDINGS_SQL),
    "season_summary": (seasons.run_season_summary, seasons.SEASON_SUMMARY_SQL),
    "reliability_by_team": (seasons.run_reliability_by_team, seasons.RELIABILITY_BY_TEAM_SQL),
    "points_share_in_team": (seasons.run_points_share_in_team, seasons.POINTS_SHARE_IN_TEAM_SQL),
    "winner_concentration": (seasons.run_winner_concentration, seasons.WINNER_CONCENTRATION_SQL),
    "championship_margin": (seasons.run_championship_margin, seasons.CHAMPIONSHIP_MARGIN_SQL),
    "grid_slot_outcomes": (seasons.run_grid_slot_outcomes, seasons.GRID_SLOT_OUTCOMES_SQL),
    "pole_to_win": (seasons.run_pole_to_win, seasons.POLE_TO_WIN_SQL),
    "fastest_lap_per_race": (laps.run_fastest_lap_per_race, laps.FASTEST_LAP_PER_RACE_SQL),
    "laps_led": (laps.run_laps_led, laps.LAPS_LED_SQL),
    "lead_changes": (laps.run_lead_changes, laps.LEAD_CHANGES_SQL),
    "gap_to_leader": (laps.run_gap_to_leader, laps.GAP_TO_LEADER_SQL),
    "first_lap_gains": (laps.run_first_lap_gains, laps.FIRST_LAP_GAINS_SQL),
    "slow_lap_flags": (laps.run_slow_lap_flags, laps.SLOW_LAP_FLAGS_SQL),
    "neutralised_laps": (laps.run_neutralised_laps, laps.NEUTRALISED_LAPS_SQL),
    "lap_time_consistency": (laps.run_lap_time_consistency, laps.LAP_TIME_CONSISTENCY_SQL),
    "circuit_lap_records": (laps.run_circuit_lap_records, laps.CIRCUIT_LAP_RECORDS_SQL),
    "race_summary": (laps.run_race_summary, laps.RACE_SUMMARY_SQL),
    "qualifying_vs_race_pace": (laps.run_qualifying_vs_race_pace, laps.QUALIFYING_VS_RACE_PACE_SQL),
    "pit_stop_summary": (pits.run_pit_stop_summary, pits.PIT_STOP_SUMMARY_SQL),
    "pit_stops_by_team": (pits.run_pit_stops_by_team, pits.PIT_STOPS_BY_TEAM_SQL),
    "stint_lengths": (pits.run_stint_lengths, pits.STINT_LENGTHS_SQL),
    "pit_duration_check": (pits.run_pit_duration_check, pits.PIT_DURATION_CHECK_SQL),
    "qualifying_best_times": (qualifying.run_qualifying_best_times, qualifying.QUALIFYING_BEST_TIMES_SQL),
    "qualifying_gap_to_pole": (qualifying.run_qualifying_gap_to_pole, qualifying.QUALIFYING_GAP_TO_POLE_SQL),
    "duplicate_rows_report": (quality.run_duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "orphan_keys_report": (quality.run_orphan_keys_report, quality.ORPHAN_KEYS_REPORT_SQL),
    "race_start_time_check": (quality.run_race_start_time_check, quality.RACE_START_TIME_CHECK_SQL),
    "constructor_namesakes": (quality.run_constructor_namesakes, quality.CONSTRUCTOR_NAMESAKES_SQL),
    "position_order_gaps": (quality.run_position_order_gaps, quality.POSITION_ORDER_GAPS_SQL),
    "results_quarantine": (quality.run_results_quarantine, quality.RESULTS_QUARANTINE_SQL),
    "lap_times_quarantine": (quality.run_lap_times_quarantine, quality.LAP_TIMES_QUARANTINE_SQL),
    "load_audit": (quality.run_load_audit, quality.LOAD_AUDIT_SQL),
    "circuit_usage": (quality.run_circuit_usage, quality.CIRCUIT_USAGE_SQL),
    "race_calendar_gaps": (quality.run_race_calendar_gaps, quality.RACE_CALENDAR_GAPS_SQL),
    "results_upsert": (incremental.run_results_upsert, incremental.RESULTS_UPSERT_SQL),
    "teammate_components": (network.run_teammate_components, network.TEAMMATE_COMPONENTS_SQL),
    "teammate_distance": (network.run_teammate_distance, network.TEAMMATE_DISTANCE_SQL),
    "qualifying_upsert": (incremental.run_qualifying_upsert, incremental.QUALIFYING_UPSERT_SQL),
    "lap_times_incremental": (incremental.run_lap_times_incremental, incremental.LAP_TIMES_INCREMENTAL_SQL),
    "pit_stops_incremental": (incremental.run_pit_stops_incremental, incremental.PIT_STOPS_INCREMENTAL_SQL),
    "results_incremental_load": (
        incremental.run_results_incremental_load,
        incremental.RESULTS_INCREMENTAL_LOAD_SQL,
    ),
    "scan_csv_typed": (operations.scan_csv_typed, operations.SCAN_CSV_TYPED_SQL),
    "scan_parquet_path": (operations.scan_parquet_path, operations.SCAN_PARQUET_PATH_SQL),
    "scan_parquet_partitioned": (operations.scan_parquet_partitioned, operations.SCAN_PARQUET_PARTITIONED_SQL),
    "scan_catalog_table": (operations.scan_catalog_table, operations.SCAN_CATALOG_TABLE_SQL),
    "sink_table_overwrite": (operations.sink_table_overwrite, operations.SINK_TABLE_OVERWRITE_SQL),
    "sink_table_partitioned": (operations.sink_table_partitioned, operations.SINK_TABLE_PARTITIONED_SQL),
    "sink_ctas": (operations.sink_ctas, operations.SINK_CTAS_SQL),
    "sink_database_location": (operations.sink_database_location, operations.SINK_DATABASE_LOCATION_SQL),
    "project_drop": (operations.project_drop, operations.PROJECT_DROP_SQL),
    "project_rename": (operations.project_rename, operations.PROJECT_RENAME_SQL),
    "project_derive": (operations.project_derive, operations.PROJECT_DERIVE_SQL),
    "project_select": (operations.project_select, operations.PROJECT_SELECT_SQL),
    "filter_comparison": (operations.filter_comparison, operations.FILTER_COMPARISON_SQL),
    "filter_parameter": (operations.filter_parameter, operations.FILTER_PARAMETER_SQL),
    "join_inner_equi": (operations.join_inner_equi, operations.JOIN_INNER_EQUI_SQL),
    "join_star": (operations.join_star, operations.JOIN_STAR_SQL),
    "join_snowflake": (operations.join_snowflake, operations.JOIN_SNOWFLAKE_SQL),
    "join_semi_in": (operations.join_semi_in, operations.JOIN_SEMI_IN_SQL),
    "agg_count_sum_avg": (operations.agg_count_sum_avg, operations.AGG_COUNT_SUM_AVG_SQL),
    "agg_multi_key": (operations.agg_multi_key, operations.AGG_MULTI_KEY_SQL),
    "agg_sum_float": (operations.agg_sum_float, operations.AGG_SUM_FLOAT_SQL),
    "agg_conditional_count": (operations.agg_conditional_count, operations.AGG_CONDITIONAL_COUNT_SQL),
    "agg_having": (operations.agg_having, operations.AGG_HAVING_SQL),
    "window_rank_global": (operations.window_rank_global, operations.WINDOW_RANK_GLOBAL_SQL),
    "window_rank_partitioned": (operations.window_rank_partitioned, operations.WINDOW_RANK_PARTITIONED_SQL),
    "sort_desc": (operations.sort_desc, operations.SORT_DESC_SQL),
    "sort_multi_key": (operations.sort_multi_key, operations.SORT_MULTI_KEY_SQL),
    "topk_with_ties": (operations.topk_with_ties, operations.TOPK_WITH_TIES_SQL),
    "fn_concat": (operations.fn_concat, operations.FN_CONCAT_SQL),
    "fn_compose_timestamp": (operations.fn_compose_timestamp, operations.FN_COMPOSE_TIMESTAMP_SQL),
    "fn_position_points": (operations.fn_position_points, operations.FN_POSITION_POINTS_SQL),
    "fn_conditional": (operations.fn_conditional, operations.FN_CONDITIONAL_SQL),
}

ORDERED = {
    "calculated_results_newest_first": ("race_year",),
    "dominant_teams_trend": ("race_year", "avg_points"),
    "dominant_drivers_trend": ("race_year", "avg_points"),
    "sort_desc": ("race_year",),
    "sort_multi_key": ("race_year", "avg_points"),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_root(request, data_dir):
    return str(data_dir / request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, raw_root, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, raw_root), duck(raw_root), sql, ordered_by=ORDERED.get(name, ()))

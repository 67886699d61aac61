"""Registry of jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from metrotrek.plans.audits import coordinates, keys, repairs, values
from metrotrek.plans.datasets import main, places, resumable
from metrotrek.plans.exchange import ingest, publish
from metrotrek.plans.goals import progress, touring, walks
from metrotrek.plans.models import propensity, recommendations, temperature, zones
from metrotrek.plans.network import graphs
from metrotrek.plans.trips import overlaps, routes, timing
from metrotrek.plans.updates import capture, noon, state_counts, visits
from metrotrek.plans.weather import climate, comfort, neighbours
from metrotrek.streaming import backfill, edits, weather

Job = Callable[..., DataFrame]

# Jobs that require only a session and the source sheet directory.
JOBS: dict[str, Job] = {
    job.__name__: job
    for job in [
        main.main_dataset_build,
        main.comfort_score_matrix,
        main.goal_city_table,
        main.city_stage_counters,
        main.roster_duplicate_gate,
        resumable.main_dataset_resume,
        places.place_weather_report_build,
        places.place_refinement,
        places.comfort_penalty_table,
        places.coordinate_coverage_gaps,
        places.area_tables_clean,
        ingest.sheet_import,
        ingest.climate_csv_ingest,
        ingest.roster_csv_ingest,
        publish.weather_long_publish,
        publish.map_layer_export,
        visits.visit_sheet_merge,
        visits.visit_history_versions,
        state_counts.state_progress_refresh,
        noon.weather_backfill_merge,
        keys.key_uniqueness_audit,
        keys.orphan_reference_audit,
        keys.metro_key_repair,
        values.visited_definitions_reconcile,
        values.weather_alignment_audit,
        values.temperature_unit_audit,
        values.photo_date_audit,
        values.trip_date_audit,
        values.state_marker_audit,
        coordinates.coordinate_outliers,
        coordinates.coordinate_repair,
        repairs.sheet_repair_apply,
        values.spot_check_sample,
        progress.region_progress_totals,
        progress.goal_criteria_progress,
        progress.population_coverage_targets,
        progress.map_grid_cells,
        progress.goal_progress_timeline,
        walks.metro_walk_rankings,
        touring.nearest_open_goals,
        touring.goal_tour_order,
        touring.seasonal_trip_plan,
        comfort.best_month_per_metro,
        comfort.comfort_season,
        comfort.monthly_destination_shortlist,
        comfort.state_month_comfort,
        comfort.comfort_threshold_sweep,
        comfort.score_penalty_agreement,
        climate.climate_annual_profile,
        climate.approx_temperature_quantiles,
        climate.seasonal_curve_fit,
        neighbours.weather_from_neighbours,
        neighbours.climate_twins,
        routes.trip_route_legs,
        routes.trip_itineraries,
        routes.trip_visit_reconcile,
        routes.state_flow_matrix,
        routes.approx_busiest_departures,
        timing.trip_summary,
        timing.metro_revisit_history,
        timing.trip_weather_fit,
        timing.active_trips_per_day,
        timing.photo_trip_attribution,
        timing.approx_metros_reached,
        overlaps.co_visited_metros,
        overlaps.similar_trips,
        graphs.route_components,
        graphs.shortest_routes_from_home,
        graphs.metro_route_rank,
        graphs.touring_areas,
        zones.climate_zones,
        temperature.temperature_from_geography,
        temperature.dusk_from_climate,
        propensity.visit_propensity,
        recommendations.trip_stop_recommendations,
        backfill.stream_edit_ingest,
        backfill.stream_latest_visit,
        backfill.stream_daily_state_activity,
        backfill.stream_edit_sessions,
        backfill.stream_new_goal_visits,
        backfill.stream_comfort_scores,
    ]
}

# Jobs for incremental inputs: updated sheets, file exports, a corrected month, or a landing directory.
FEED_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in [
        main.city_and_state_tables,
        capture.capture_sheet_changes,
        ingest.load_climate_csv,
        ingest.load_roster_csv,
        publish.weather_month_reload,
        edits.land_edits,
        edits.track_latest_visits,
        edits.track_daily_activity,
        edits.track_edit_sessions,
        edits.track_new_goal_visits,
        weather.track_comfort_scores,
    ]
}

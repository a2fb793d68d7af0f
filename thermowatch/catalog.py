"""Registry of the batch jobs that run on a folder of input tables, keyed by job name."""

from thermowatch.learning.anomalies import learn_window_anomalies
from thermowatch.learning.causes import learn_incident_causes
from thermowatch.learning.clusters import cluster_devices
from thermowatch.learning.forecast import forecast_temperature
from thermowatch.learning.heater import learn_heater_states
from thermowatch.learning.scenarios import learn_trace_scenarios
from thermowatch.plans.fleet.ambient import ambient_at_alerts
from thermowatch.plans.fleet.power import room_outages, shared_circuits
from thermowatch.plans.fleet.status import (
    fleet_status,
    site_alert_rollup,
    worst_devices,
)
from thermowatch.plans.history.export import export_traces
from thermowatch.plans.history.series import (
    hourly_summaries,
    resample_minutes,
    smoothed_temperature,
)
from thermowatch.plans.history.thinning import thin_history
from thermowatch.plans.incidents.logbook import (
    detection_delay,
    recovery_times,
    unlogged_switch_offs,
)
from thermowatch.plans.ingest.history import clean_readings, merge_messages_into_history
from thermowatch.plans.ingest.messages import (
    alert_messages,
    ingest_messages,
    ingest_rejects,
)
from thermowatch.plans.ingest.recovery import recover_rejects
from thermowatch.plans.profiles.calibration import calibrate_setpoints
from thermowatch.plans.profiles.cooling_fit import fit_cooling_constants
from thermowatch.plans.profiles.edits import (
    apply_profile_edits,
    setpoint_history,
    verdicts_as_of_profile,
)
from thermowatch.plans.profiles.validation import validate_profiles
from thermowatch.plans.quality.boards import split_shared_names
from thermowatch.plans.quality.connections import connection_sessions
from thermowatch.plans.quality.timing import cadence_and_lag, reporting_gaps
from thermowatch.plans.quality.values import (
    sensor_health,
    spike_readings,
    stuck_sensors,
)
from thermowatch.plans.sketches.estimates import (
    approx_active_devices,
    approx_chatty_senders,
    approx_temperature_quantiles,
)
from thermowatch.plans.thermal.band import (
    daily_time_in_band,
    mean_kinetic_temperature,
    temperature_excursions,
)
from thermowatch.plans.thermal.dynamics import (
    sharp_drops,
    temperature_drift,
    thermostat_cycles,
)
from thermowatch.plans.traces.evaluation import replay_confusion, tune_fit_threshold
from thermowatch.plans.traces.onset import best_onset
from thermowatch.plans.traces.replay import (
    cooling_residuals,
    replay_profiled_traces,
    trace_file_audit,
)
from thermowatch.plans.traces.shapes import similar_traces, trace_segments
from thermowatch.plans.verdicts.boards import board_verdicts
from thermowatch.plans.verdicts.clocks import corrected_clock_verdicts
from thermowatch.plans.verdicts.episodes import (
    alert_runs,
    episode_verdicts,
    rescue_deadlines,
    switch_off_episodes,
)
from thermowatch.plans.verdicts.frames import replay_devices, rolling_frames
from thermowatch.plans.verdicts.refresh import refresh_verdicts
from thermowatch.plans.verdicts.sweeps import lateness_sweep, threshold_sweep
from thermowatch.plans.verdicts.windows import (
    profiled_verdicts,
    window_coverage,
    window_series,
    window_verdicts,
)

_JOBS = (
    episode_verdicts,
    switch_off_episodes,
    rescue_deadlines,
    alert_runs,
    rolling_frames,
    replay_devices,
    refresh_verdicts,
    threshold_sweep,
    lateness_sweep,
    window_verdicts,
    profiled_verdicts,
    window_series,
    window_coverage,
    corrected_clock_verdicts,
    board_verdicts,
    replay_confusion,
    tune_fit_threshold,
    best_onset,
    trace_file_audit,
    cooling_residuals,
    replay_profiled_traces,
    trace_segments,
    similar_traces,
    clean_readings,
    merge_messages_into_history,
    ingest_messages,
    ingest_rejects,
    recover_rejects,
    alert_messages,
    calibrate_setpoints,
    fit_cooling_constants,
    apply_profile_edits,
    setpoint_history,
    verdicts_as_of_profile,
    export_traces,
    hourly_summaries,
    resample_minutes,
    smoothed_temperature,
    thin_history,
    ambient_at_alerts,
    room_outages,
    shared_circuits,
    fleet_status,
    site_alert_rollup,
    worst_devices,
    daily_time_in_band,
    mean_kinetic_temperature,
    temperature_excursions,
    sharp_drops,
    thermostat_cycles,
    temperature_drift,
    validate_profiles,
    split_shared_names,
    connection_sessions,
    reporting_gaps,
    cadence_and_lag,
    sensor_health,
    stuck_sensors,
    spike_readings,
    detection_delay,
    recovery_times,
    unlogged_switch_offs,
    approx_temperature_quantiles,
    approx_active_devices,
    approx_chatty_senders,
    learn_window_anomalies,
    learn_incident_causes,
    cluster_devices,
    forecast_temperature,
    learn_heater_states,
    learn_trace_scenarios,
)

TABLE_JOBS = {job.__name__: job for job in _JOBS}

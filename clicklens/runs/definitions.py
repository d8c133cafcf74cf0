"""Reference SQL definitions of the event log reports."""

from clicklens.functions.definitions import position, total


def _json_string(*path: str) -> str:
    json_path = "".join(f'."{key}"' for key in path)
    return f"json_extract_string(event, '${json_path}')"


def _json_bigint(*path: str) -> str:
    return f"TRY_CAST({_json_string(*path)} AS BIGINT)"


def _task_metric(*path: str) -> str:
    return f"coalesce({_json_bigint('Task Metrics', *path)}, 0)"


LOG_TABLES = f"""
events AS MATERIALIZED (
    SELECT *, {_json_string("Event")} AS kind
    FROM (
        SELECT regexp_extract(file_path, 'eventlog_v2_([^/]*)/', 1) AS app, line_id, TRY_CAST(line AS JSON) AS event
        FROM app_log_lines
    )
    WHERE app <> '' AND json_type(event) = 'OBJECT'
),
tasks AS (
    SELECT app, {_json_bigint("Stage ID")} AS stage_id, {_json_bigint("Stage Attempt ID")} AS stage_attempt,
        {_json_bigint("Task Info", "Task ID")} AS task_id, {_json_string("Task Info", "Executor ID")} AS executor_id,
        {_json_string("Task End Reason", "Reason")} AS reason, reason IS DISTINCT FROM 'Success' AS failed,
        {_json_bigint("Task Metrics", "Executor Run Time")} AS run_ms,
        {_json_bigint("Task Info", "Launch Time")} AS launched, {_json_bigint("Task Info", "Finish Time")} - launched AS busy,
        {_task_metric("JVM GC Time")} AS gc, {_task_metric("Disk Bytes Spilled")} AS spill,
        {_task_metric("Input Metrics", "Records Read")} AS records, {_task_metric("Input Metrics", "Bytes Read")} AS bytes_read,
        {_task_metric("Shuffle Read Metrics", "Local Bytes Read")}
            + {_task_metric("Shuffle Read Metrics", "Remote Bytes Read")} AS shuffle_read,
        {_task_metric("Shuffle Write Metrics", "Shuffle Bytes Written")} AS shuffle_write
    FROM events WHERE kind = 'SparkListenerTaskEnd'
),
job_starts AS (
    SELECT app, line_id, event, {_json_bigint("Job ID")} AS job_id, {_json_string("Properties", "spark.jobGroup.id")} AS job_group,
        list_distinct(CAST({_json_string("Stage IDs")} AS BIGINT[])) AS stage_ids
    FROM events WHERE kind = 'SparkListenerJobStart' AND job_id IS NOT NULL
),
jobs AS (SELECT * FROM job_starts QUALIFY {position("line_id", "app, job_id")} = 1)
"""

EVENT_LOG_SUMMARY = f"""
WITH {LOG_TABLES},
owners AS (
    SELECT app, stage_id, first(job_group ORDER BY job_id, line_id) AS job_group
    FROM (SELECT *, unnest(stage_ids) AS stage_id FROM job_starts) GROUP BY ALL
)
SELECT app, job_group, count(*) AS tasks, {total("records")} AS input_records,
    {total("shuffle_read")} AS shuffle_read_bytes, {total("shuffle_write")} AS shuffle_write_bytes,
    {total("spill")} AS spill_bytes, max(run_ms) AS max_task_ms, median(run_ms) AS median_task_ms
FROM tasks LEFT JOIN owners USING (app, stage_id) GROUP BY app, job_group
"""

STAGE_TASK_SKEW = f"""
WITH {LOG_TABLES}
SELECT app, stage_id, stage_attempt, count(*) AS tasks, median(run_ms) AS median_ms, max(run_ms) AS max_ms,
    max(run_ms) / nullif(median(run_ms), 0) AS skew_ratio,
    first(task_id ORDER BY run_ms DESC, task_id) AS slowest_task_id,
    max(shuffle_read) AS max_shuffle_read_bytes, {total("spill")} AS spill_bytes
FROM tasks WHERE NOT failed AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL AND run_ms IS NOT NULL
GROUP BY app, stage_id, stage_attempt
"""

EXECUTOR_LOAD = f"""
WITH {LOG_TABLES}
SELECT app, executor_id, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
    first(reason ORDER BY alike DESC, reason) FILTER (failed AND reason IS NOT NULL) AS top_failure,
    {total("busy")} AS busy_ms, {total("gc")} AS gc_ms, {total("spill")} AS spill_bytes,
    {total("busy")} / nullif(sum(sum(busy)) OVER (PARTITION BY app), 0) AS busy_share
FROM (SELECT *, count(*) OVER (PARTITION BY app, executor_id, reason) AS alike FROM tasks)
GROUP BY app, executor_id
"""

TASK_CONCURRENCY = f"""
WITH {LOG_TABLES},
levels AS (
    SELECT *, (
        SELECT count(*) FROM tasks other
        WHERE other.app = own.app AND other.launched <= own.launched AND own.launched < other.launched + other.busy
    ) AS running
    FROM tasks own WHERE busy > 0
)
SELECT app, max(running) AS peak_tasks,
    epoch_ms(first(launched ORDER BY running DESC, launched)) AT TIME ZONE 'UTC' AS peak_time,
    {total("busy")} AS busy_ms, max(launched + busy) - min(launched) AS span_ms,
    busy_ms / span_ms / peak_tasks AS utilisation
FROM levels GROUP BY app
"""

RUN_SETTINGS_COMPARISON = f"""
WITH {LOG_TABLES},
firsts AS (SELECT * FROM events QUALIFY {position("line_id", "app, kind")} = 1),
starts AS (
    SELECT app, {_json_string("App Name")} AS app_name, {_json_bigint("Timestamp")} AS started
    FROM firsts WHERE kind = 'SparkListenerApplicationStart'
),
ends AS (SELECT app, {_json_bigint("Timestamp")} AS ended FROM firsts WHERE kind = 'SparkListenerApplicationEnd'),
settings AS (
    SELECT app, {_json_string("Spark Properties", "spark.executor.memory")} AS executor_memory,
        {_json_string("Spark Properties", "spark.sql.shuffle.partitions")} AS shuffle_partitions,
        {_json_string("Spark Properties", "spark.sql.autoBroadcastJoinThreshold")} AS broadcast_threshold
    FROM firsts WHERE kind = 'SparkListenerEnvironmentUpdate'
),
work AS (SELECT app, sum(shuffle_write) AS written, sum(spill) AS spilled FROM tasks GROUP BY app)
SELECT app_name, executor_memory, shuffle_partitions, broadcast_threshold, count(*) AS runs,
    median(ended - started) AS median_run_ms, avg(coalesce(written, 0)) AS avg_shuffle_write_bytes,
    avg(coalesce(spilled, 0)) AS avg_spill_bytes
FROM starts JOIN ends USING (app) LEFT JOIN settings USING (app) LEFT JOIN work USING (app)
WHERE ended - started IS NOT NULL GROUP BY ALL
"""

_JOB_ENDS = f"""
ends AS (
    SELECT app, {_json_bigint("Job ID")} AS job_id, {_json_bigint("Completion Time")} AS completed,
        {_json_string("Job Result", "Result")} AS logged_result, true AS ended
    FROM events WHERE kind = 'SparkListenerJobEnd' QUALIFY {position("line_id", "app, job_id")} = 1
)
"""

JOB_TIMELINE = f"""
WITH {LOG_TABLES}, {_JOB_ENDS},
stages AS (
    SELECT *, job_id > min(job_id) OVER (PARTITION BY app, stage_id) AS reused
    FROM (SELECT app, job_id, unnest(stage_ids) AS stage_id FROM jobs)
),
ran AS (SELECT app, job_id, failed FROM stages JOIN tasks USING (app, stage_id) WHERE NOT reused)
SELECT app, job_id, job_group, epoch_ms({_json_bigint("Submission Time")}) AT TIME ZONE 'UTC' AS submitted_at,
    completed - {_json_bigint("Submission Time")} AS duration_ms, if(ended, logged_result, 'unfinished') AS result,
    (SELECT count(*) FROM stages s WHERE (s.app, s.job_id) = (j.app, j.job_id)) AS stages,
    (SELECT count(*) FROM stages s WHERE (s.app, s.job_id) = (j.app, j.job_id) AND reused) AS reused_stages,
    (SELECT count(*) FROM ran r WHERE (r.app, r.job_id) = (j.app, j.job_id)) AS tasks,
    (SELECT count(*) FROM ran r WHERE (r.app, r.job_id) = (j.app, j.job_id) AND failed) AS failed_tasks
FROM jobs j LEFT JOIN ends USING (app, job_id)
"""

JOB_CRITICAL_PATH = f"""
WITH RECURSIVE {LOG_TABLES},
infos AS (
    SELECT app, job_id, {_json_bigint("Stage ID")} AS stage_id, CAST({_json_string("Parent IDs")} AS BIGINT[]) AS parents
    FROM (SELECT app, job_id, unnest(json_extract(event, '$."Stage Infos"[*]')) AS event FROM jobs)
    WHERE stage_id IS NOT NULL
),
times AS (
    SELECT app, {_json_bigint("Stage Info", "Stage ID")} AS stage_id,
        sum(greatest({_json_bigint("Stage Info", "Completion Time")} - {_json_bigint("Stage Info", "Submission Time")}, 0)) AS ms
    FROM events WHERE kind = 'SparkListenerStageCompleted' GROUP BY ALL
),
stages AS (
    SELECT app, job_id, stage_id,
        if(job_id > min(job_id) OVER (PARTITION BY app, stage_id), 0, coalesce(ms, 0)) AS ms
    FROM (SELECT DISTINCT app, job_id, stage_id FROM infos) LEFT JOIN times USING (app, stage_id)
),
chains AS (
    SELECT app, job_id, stage_id, ms, 1 AS depth FROM stages
    UNION
    SELECT s.app, s.job_id, s.stage_id, c.ms + s.ms, c.depth + 1
    FROM stages s JOIN infos i USING (app, job_id, stage_id)
    JOIN chains c ON c.app = s.app AND c.job_id = s.job_id
    WHERE c.stage_id < s.stage_id AND list_contains(i.parents, c.stage_id)
)
SELECT app, job_id, CAST(coalesce(longest, 0) AS BIGINT) AS critical_path_ms, coalesce(deepest, 0) AS depth,
    coalesce(summed, 0) AS total_stage_ms
FROM jobs
LEFT JOIN (SELECT app, job_id, max(ms) AS longest, max(depth) AS deepest FROM chains GROUP BY ALL) USING (app, job_id)
LEFT JOIN (SELECT app, job_id, {total("ms")} AS summed FROM stages GROUP BY ALL) USING (app, job_id)
"""

CACHED_STORAGE_USAGE = f"""
WITH {LOG_TABLES},
updates AS (
    SELECT app, line_id, {_json_string("Block Updated Info", "Block ID")} AS block_id,
        TRY_CAST(split_part(block_id, '_', 2) AS BIGINT) AS dataset_id,
        {_json_string("Block Updated Info", "Block Manager ID", "Executor ID")} AS executor_id,
        coalesce({_json_bigint("Block Updated Info", "Memory Size")}, 0) AS memory,
        coalesce({_json_bigint("Block Updated Info", "Disk Size")}, 0) AS disk,
        lead(line_id) OVER (PARTITION BY app, block_id, executor_id ORDER BY line_id) AS replaced_at
    FROM events WHERE kind = 'SparkListenerBlockUpdated' AND regexp_full_match(block_id, 'rdd_[0-9]+_[0-9]+')
),
moments AS (
    SELECT now.app, now.dataset_id, now.line_id, count(*) FILTER (held.memory + held.disk > 0) AS blocks,
        {total("held.memory")} AS memory_bytes, {total("held.disk")} AS disk_bytes
    FROM updates now JOIN updates held USING (app, dataset_id)
    WHERE held.line_id <= now.line_id AND (held.replaced_at IS NULL OR held.replaced_at > now.line_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (line_id), max(memory_bytes + disk_bytes) OVER (PARTITION BY app, dataset_id) AS peak_bytes
FROM moments QUALIFY {position("line_id DESC", "app, dataset_id")} = 1
"""

_TIMED_JOBS = f"""
{_JOB_ENDS},
timed AS (
    SELECT app, job_id, job_group, {_json_bigint("Submission Time")} AS submitted, completed
    FROM jobs JOIN ends USING (app, job_id) WHERE completed >= submitted
)
"""

IDLE_BETWEEN_JOBS = f"""
WITH {LOG_TABLES}, {_TIMED_JOBS},
gaps AS (
    SELECT *, greatest(submitted - (
        SELECT max(completed) FROM timed other
        WHERE other.app = own.app AND (other.submitted, other.job_id) < (own.submitted, own.job_id)
    ), 0) AS gap
    FROM timed own
)
SELECT app, count(*) AS jobs, max(completed) - min(submitted) AS span_ms, {total("gap")} AS idle_ms,
    max(gap) AS longest_gap_ms, first(job_id ORDER BY gap DESC, job_id) FILTER (gap > 0) AS longest_gap_job_id,
    idle_ms / nullif(span_ms, 0) AS idle_share
FROM gaps GROUP BY app
"""

LOOP_ITERATIONS = " UNION ALL ".join(f"""(
    WITH {LOG_TABLES.replace("app_log_lines", table)}, {_TIMED_JOBS}
    SELECT '{table}' AS table_name, app, rtrim(job_group, '0123456789')[:-2] AS loop_name,
        TRY_CAST(regexp_extract(job_group, '_([0-9]+)$', 1) AS BIGINT) AS iteration,
        count(*) AS step_jobs, max(completed) - min(submitted) AS ms
    FROM timed WHERE iteration IS NOT NULL GROUP BY ALL
    )""" for table in ("app_log_lines", "loop_log_lines"))

LOOP_TRENDS = f"""
SELECT table_name, app, loop_name, count(*) AS iterations, {total("step_jobs")} AS jobs, {total("ms")} AS total_ms,
    first(ms ORDER BY iteration) AS first_ms, max(ms) AS max_ms,
    if(count(*) > 1, regr_slope(ms, iteration), NULL) AS slope_ms, median(ms) AS median_ms
FROM ({LOOP_ITERATIONS}) GROUP BY table_name, app, loop_name
"""

RUN_COMPARISON = f"""
WITH {LOG_TABLES},
firsts AS (SELECT * FROM events QUALIFY {position("line_id", "app, kind")} = 1),
updates AS (
    SELECT app, event -> 'Spark Properties' AS properties FROM firsts WHERE kind = 'SparkListenerEnvironmentUpdate'
),
settings AS (
    SELECT app, unnest(map_entries(CAST(properties AS MAP(VARCHAR, VARCHAR))), recursive := true) FROM updates
),
runs AS (
    SELECT app, {_json_string("App Name")} AS app_name, {_json_bigint("Timestamp")} AS started
    FROM firsts WHERE kind = 'SparkListenerApplicationStart' AND app_name IS NOT NULL AND started IS NOT NULL
),
pairs AS (
    SELECT app, app_name, lag(app) OVER (PARTITION BY app_name ORDER BY started, app) AS previous_app
    FROM runs QUALIFY previous_app IS NOT NULL
),
changes AS (
    SELECT app, string_agg(key, ',' ORDER BY key) AS names
    FROM (
        SELECT pairs.app, key FROM pairs JOIN settings ON settings.app IN (pairs.app, previous_app)
        GROUP BY ALL HAVING count(value) = 1 OR count(DISTINCT value) = 2
    )
    GROUP BY app
),
times AS (SELECT app, job_group, CAST(sum(duration_ms) AS BIGINT) AS ms FROM ({JOB_TIMELINE}) GROUP BY ALL),
work AS ({EVENT_LOG_SUMMARY}),
compared AS (SELECT DISTINCT pairs.*, job_group FROM pairs JOIN times ON times.app IN (pairs.app, previous_app))
SELECT c.app, c.job_group, app_name, previous_app, t.ms AS group_ms, pt.ms AS previous_group_ms,
    if(t.ms > 0 AND pt.ms > 0, t.ms / pt.ms, NULL) AS slowdown,
    coalesce(w.shuffle_write_bytes, 0) AS shuffle_write_bytes,
    coalesce(pw.shuffle_write_bytes, 0) AS previous_shuffle_write_bytes,
    coalesce(w.spill_bytes, 0) AS spill_bytes, coalesce(pw.spill_bytes, 0) AS previous_spill_bytes,
    if(c.app IN (SELECT app FROM updates) AND previous_app IN (SELECT app FROM updates), coalesce(names, ''), NULL)
        AS changed_settings
FROM compared c LEFT JOIN changes ON changes.app = c.app
    LEFT JOIN times t ON t.app = c.app AND t.job_group IS NOT DISTINCT FROM c.job_group
    LEFT JOIN times pt ON pt.app = previous_app AND pt.job_group IS NOT DISTINCT FROM c.job_group
    LEFT JOIN work w ON w.app = c.app AND w.job_group IS NOT DISTINCT FROM c.job_group
    LEFT JOIN work pw ON pw.app = previous_app AND pw.job_group IS NOT DISTINCT FROM c.job_group
"""

TASK_FAILURE_CAUSES = f"""
WITH {LOG_TABLES},
failures AS (
    SELECT app, {_json_bigint("Stage ID")} AS stage_id, {_json_string("Task End Reason", "Reason")} AS reason,
        split_part({_json_string("Task End Reason", "Full Stack Trace")}, chr(10), 1) AS heading,
        nullif(regexp_replace(heading, '[0-9]+', '#', 'g'), '') AS error,
        greatest({_json_bigint("Task Info", "Finish Time")} - {_json_bigint("Task Info", "Launch Time")}, 0) AS lost
    FROM events WHERE kind = 'SparkListenerTaskEnd' AND reason IS DISTINCT FROM 'Success'
)
SELECT reason, error, count(*) AS failed_tasks, count(DISTINCT app) AS apps,
    count(DISTINCT (app, stage_id)) FILTER (stage_id IS NOT NULL) AS stages, {total("lost")} AS wasted_ms,
    first(app ORDER BY alike DESC, app) AS worst_app
FROM (SELECT *, count(*) OVER (PARTITION BY reason, error, app) AS alike FROM failures)
GROUP BY reason, error
"""

STAGE_LINEAGE = f"""
WITH RECURSIVE {LOG_TABLES},
infos AS (
    SELECT app, unnest(json_extract(event, '$."Stage Infos"[*]')) AS event
    FROM events WHERE kind = 'SparkListenerJobStart'
    UNION ALL
    SELECT app, json_extract(event, '$."Stage Info"') FROM events WHERE kind = 'SparkListenerStageCompleted'
),
mentions AS (
    SELECT app, {_json_bigint("Stage ID")} AS stage_id, CAST({_json_string("Parent IDs")} AS BIGINT[]) AS parents
    FROM infos WHERE stage_id IS NOT NULL
),
stages AS (
    SELECT app, stage_id, {total("bytes_read")} AS input_bytes, {total("shuffle_write")} AS shuffle_write_bytes
    FROM (SELECT DISTINCT app, stage_id FROM mentions) LEFT JOIN (FROM tasks WHERE NOT failed) USING (app, stage_id)
    GROUP BY app, stage_id
),
links AS (
    SELECT DISTINCT app, stage_id AS child, parent FROM (SELECT *, unnest(parents) AS parent FROM mentions)
    WHERE parent < stage_id
),
reached AS (
    SELECT app, stage_id, stage_id AS child FROM stages
    UNION
    SELECT app, stage_id, parent FROM reached JOIN links USING (app, child)
),
sources AS (
    SELECT app, stage_id, count(*) - 1 AS ancestors, {total("input_bytes")} AS source_bytes
    FROM reached JOIN (SELECT app, stage_id AS child, input_bytes FROM stages) USING (app, child) GROUP BY app, stage_id
)
SELECT app, stage_id, ancestors, input_bytes, shuffle_write_bytes, source_bytes,
    shuffle_write_bytes / nullif(source_bytes, 0) AS inflation
FROM stages JOIN sources USING (app, stage_id)
"""

SLOW_EXECUTORS = f"""
WITH {LOG_TABLES},
paces AS (
    SELECT app, stage_id, stage_attempt, executor_id, count(*) AS tasks,
        median(run_ms / (bytes_read + shuffle_read)) AS pace
    FROM tasks WHERE NOT failed AND run_ms > 0 AND bytes_read + shuffle_read > 0 GROUP BY ALL
),
ratios AS (
    SELECT app, own.executor_id, own.tasks, own.pace / avg(other.pace) AS ratio
    FROM paces AS own JOIN paces AS other USING (app, stage_id, stage_attempt)
    WHERE own.executor_id <> other.executor_id
    GROUP BY app, stage_id, stage_attempt, own.executor_id, own.tasks, own.pace
)
SELECT app, executor_id, count(*) AS stage_attempts, {total("tasks")} AS tasks, median(ratio) AS slowdown
FROM ratios GROUP BY app, executor_id
"""

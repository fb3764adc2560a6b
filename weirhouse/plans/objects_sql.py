"""DuckDB reference queries for the jobs in ``objects``."""

_URI_PATTERN = r"'(?s)^gs://([a-z0-9_.-]+)/(.+)$'"

_OBJECTS_CTE = f"""
WITH objects AS (
    SELECT *, 'gs://' || bucket_name || '/' || object_name AS uri,
           NOT (ends_with(object_name, '/') OR ends_with(object_name, '/_SUCCESS')) AS is_data
    FROM object_listing QUALIFY row_number() OVER (PARTITION BY bucket_name, object_name ORDER BY revision DESC) = 1
), inputs AS (
    SELECT * FROM flows JOIN objects
      ON regexp_matches(raw_path, {_URI_PATTERN}) AND bucket_name = regexp_extract(raw_path, {_URI_PATTERN}, 1)
     AND starts_with(object_name, regexp_extract(raw_path, {_URI_PATTERN}, 2) || '/')
)
"""

RECENT_OBJECTS = f"""{_OBJECTS_CTE}
SELECT bucket_name, object_name, uri, size_bytes, updated_at
FROM objects WHERE is_data AND updated_at >= TIMESTAMP '2024-05-25'
"""

FOLDER_USAGE = f"""{_OBJECTS_CTE}, levels AS (
    SELECT *, unnest(range(len(segments))) AS depth
    FROM (SELECT *, string_split(object_name, '/') AS segments FROM objects) WHERE is_data
)
SELECT bucket_name, CASE WHEN depth = 0 THEN '' ELSE array_to_string(segments[1:depth], '/') || '/' END AS folder,
       depth::INTEGER AS depth, count(*) AS n_objects, count(*) FILTER (size_bytes = 0) AS n_empty,
       sum(size_bytes)::BIGINT AS total_bytes, max(updated_at) AS newest_at
FROM levels GROUP BY ALL
"""

INCOMPLETE_FOLDERS = f"""{_OBJECTS_CTE}, placed AS (
    SELECT *, regexp_extract(object_name, '(?s)^.*/') AS folder FROM objects WHERE contains(object_name, '/')
), folders AS (
    SELECT bucket_name, folder, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes,
           max(updated_at) AS newest_at
    FROM placed WHERE is_data GROUP BY ALL
)
SELECT f.bucket_name, f.folder, CASE WHEN m.uri IS NULL THEN 'no_marker' ELSE 'changed_after_marker' END AS problem,
       n_objects, total_bytes, newest_at
FROM folders f LEFT JOIN objects m ON m.bucket_name = f.bucket_name AND m.object_name = f.folder || '_SUCCESS'
WHERE m.uri IS NULL OR newest_at > m.updated_at
"""

DUPLICATE_OBJECTS = f"""{_OBJECTS_CTE}
SELECT bucket_name, object_name, first_value(uri) OVER by_age AS original_uri, size_bytes,
       count(*) OVER (PARTITION BY checksum, size_bytes) AS n_copies
FROM objects WHERE is_data AND checksum IS NOT NULL AND size_bytes > 0
WINDOW by_age AS (PARTITION BY checksum, size_bytes ORDER BY updated_at, bucket_name, object_name)
QUALIFY row_number() OVER by_age > 1
"""

PATH_PARTS = f"""
SELECT entity, path_role, coalesce(regexp_matches(uri, {_URI_PATTERN}), false) AS is_valid,
       CASE WHEN is_valid THEN regexp_extract(uri, {_URI_PATTERN}, 1) END AS bucket_name,
       CASE WHEN is_valid THEN regexp_extract(uri, {_URI_PATTERN}, 2) END AS object_key,
       CASE WHEN is_valid THEN string_split(uri, '/')[-1] END AS last_segment
FROM (SELECT entity, unnest(['raw', 'trusted', 'error']) AS path_role,
             unnest([raw_path, trusted_path, error_path]) AS uri FROM flows)
"""

INPUT_SIZES = f"""{_OBJECTS_CTE}, sizes AS (
    SELECT entity, count(*) AS n, sum(size_bytes)::BIGINT AS total, max(updated_at) AS newest_at
    FROM inputs GROUP BY ALL
)
SELECT entity,
       CASE WHEN regexp_matches(raw_path, {_URI_PATTERN}) THEN NULL
            ELSE 'Invalid source path: ' || coalesce(raw_path, '') END AS error,
       CASE WHEN error IS NULL THEN coalesce(n, 0) END AS n_objects,
       CASE WHEN error IS NULL THEN coalesce(total, 0) END AS total_bytes, newest_at
FROM flows LEFT JOIN sizes USING (entity)
"""

ORPHANED_FOLDERS = f"""{_OBJECTS_CTE}
SELECT bucket_name, regexp_extract(object_name, '(?s)^.*/') AS folder, count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS total_bytes, max(updated_at) AS newest_at
FROM objects o
WHERE is_data AND NOT EXISTS (
    FROM ({PATH_PARTS}) p WHERE p.bucket_name = o.bucket_name
     AND starts_with(o.object_name, if(path_role = 'raw', object_key, rtrim(object_key, '/')) || '/')
)
GROUP BY ALL
"""

SELECTED_INPUTS = f"""{_OBJECTS_CTE}
SELECT entity, bucket_name, object_name, size_bytes, NOT ends_with(object_name, '.' || file_format) AS wrong_extension
FROM inputs WHERE is_data AND DATE '2024-05-30' - updated_at::DATE <= coalesce(days_back, 5)
"""

PLANNED_MOVES = f"""{_OBJECTS_CTE}, moves AS (
    SELECT entity, uri AS source_uri,
           rtrim(error_path, '/') || '/' || string_split(object_name, '/')[-1] AS destination_uri
    FROM inputs WHERE is_data AND regexp_matches(error_path, {_URI_PATTERN}) AND NOT ends_with(object_name, '.' || file_format)
)
SELECT *, count(DISTINCT source_uri) OVER (PARTITION BY destination_uri) AS n_sharing FROM moves
"""

BACKLOGS = f"""{_OBJECTS_CTE}, successes AS (
    SELECT entity, max(finished_at) AS last_success_at
    FROM run_log WHERE coalesce(errors['PipelineExecution'], 'No errors') = 'No errors' GROUP BY ALL
)
SELECT entity, last_success_at, count(*) AS n_pending, sum(size_bytes)::BIGINT AS pending_bytes,
       min(updated_at) AS oldest_pending_at
FROM inputs LEFT JOIN successes USING (entity)
WHERE is_data AND (last_success_at IS NULL OR updated_at > last_success_at) GROUP BY ALL
"""

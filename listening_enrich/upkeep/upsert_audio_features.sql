-- uses: flatten_feature_responses, output_features
WITH latest AS (
    SELECT * EXCLUDE (request_id, entry_no, uri, track_href, analysis_url)
    FROM flatten_feature_responses
    QUALIFY row_number() OVER (
        PARTITION BY trackID ORDER BY fetched_at DESC, request_id DESC, entry_no) = 1
), different AS (
    SELECT * EXCLUDE (fetched_at) FROM latest EXCEPT SELECT * FROM output_features
)
SELECT * EXCLUDE (fetched_at),
       CASE WHEN trackID NOT IN (SELECT trackID FROM output_features) THEN 'inserted'
            WHEN trackID IN (SELECT trackID FROM different) THEN 'updated'
            ELSE 'unchanged' END AS change,
       fetched_at
FROM latest
UNION ALL
SELECT *, 'unchanged', NULL FROM output_features ANTI JOIN latest USING (trackID)

-- uses: counted_matches, resolve_by_search
SELECT artistName, trackName, c.trackID AS catalog_trackID, s.trackID AS search_trackID,
       CASE WHEN s.trackID = 'ERROR' THEN 'search_error'
            WHEN c.trackID = 'MISSING' THEN 'search_only'
            WHEN s.trackID = 'MISSING' THEN 'catalog_only'
            ELSE 'other_track' END AS kind,
       plays
FROM counted_matches AS c
JOIN resolve_by_search AS s USING (artistName, trackName)
WHERE c.trackID != s.trackID

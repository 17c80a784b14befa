-- uses: resolve_tracks, output_features
SELECT * FROM resolve_tracks LEFT JOIN output_features USING (trackID)

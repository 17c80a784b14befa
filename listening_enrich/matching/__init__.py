"""Match plays to catalog tracks by artist and title, then enrich them with features and genres."""

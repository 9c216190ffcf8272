"""DataFrame-to-DataFrame analyses of the station archive."""

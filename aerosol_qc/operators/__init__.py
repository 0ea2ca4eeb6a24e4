"""DataFrame-to-DataFrame operators. None requires an entire station, or any other group, to fit in one task."""

"""Market price analytics: snapshots, bars, spikes, sessions and co-movement between metals."""

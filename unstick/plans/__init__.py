"""Jobs that publish outputs: replays, sweeps, loads and deliveries."""

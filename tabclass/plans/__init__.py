"""End-to-end batch jobs. Each takes its paths as arguments and overwrites its output on a rerun."""

"""Multi-step batch jobs that write to a target and can be rerun after an interruption."""

"""End-to-end jobs. Each stage reads the previous stage's output files, so it can be run or restarted independently."""

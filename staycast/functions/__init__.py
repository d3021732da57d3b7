"""Column expressions shared by the operators: text, time, codes, labels, hashes and disclosure rules."""

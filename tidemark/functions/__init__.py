"""Column expressions shared by the operators: packed decoders, blanks, dates, names."""

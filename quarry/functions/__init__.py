"""Column expressions shared by the operators: text cleaning, id lists, vectors, ranking."""

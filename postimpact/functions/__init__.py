"""Column builders shared by the operators: text, time, lexicon and statistics helpers."""

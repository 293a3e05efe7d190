"""Column expressions: the number rule, encoders and the JSON message codec."""

"""Models trained on plaintext sessions in the trusted environment."""

"""Multi-stage jobs composed from the operators: page write-back and the full catalogue run."""

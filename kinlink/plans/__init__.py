"""Pipelines composed from the operators, and the jobs run over table folders."""

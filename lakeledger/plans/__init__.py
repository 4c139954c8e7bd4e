"""Compositions of operators into the payments pipeline and its reports."""

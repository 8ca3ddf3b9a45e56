"""The jobs and reports; each query is a function of a session and a source folder."""

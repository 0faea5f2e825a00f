"""Jobs: each takes a session and the folder (or catalog) holding the tables.

The functions here wire sources to operators and, where a job writes, to a
fresh run folder under the session's shared checkpoint folder.
"""

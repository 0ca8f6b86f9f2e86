"""Jobs: each takes a session and the folder of input tables and returns a DataFrame.

Jobs that store results take an optional ``store_dir``; without one they
write under a fresh folder inside the session's shared checkpoint folder.
"""

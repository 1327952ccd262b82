"""The models, and the jobs that build them.

A *model* is a function from DataFrames to a DataFrame that declares its inputs. A *job* takes a session and the folder
of the raw tables, runs models, stores what they give in a lake, and returns a DataFrame.
"""

"""Jobs that prepare text for training language models: filtering, removing
duplicates, finding secrets, formatting chats, tokenising, packing and archiving.

Each module holds one operator, which takes and returns DataFrames, and the job
that applies it to a whole table of a folder.
"""

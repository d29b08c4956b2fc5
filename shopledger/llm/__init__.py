"""Jobs that turn a document table into training text.

Each module holds one operator with its own general interface; ``queries`` applies
them to whole tables under one root folder. The rest of the package does not
depend on this one.
"""

"""DataFrame -> DataFrame operators over decoded readings, tokens and alerts.

Each works on a batch DataFrame and, unless its docstring says otherwise, on a
streaming one too.
"""

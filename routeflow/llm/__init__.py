"""Operators that prepare text for training language models.

They take a DataFrame of documents with a string column ``text`` and, where documents are compared
or labelled, an integer ``doc_id``. Unless documented otherwise, each operator:

- only adds columns, so duplicate rows are preserved and empty input produces empty output;
- overwrites input columns that share a name with an added column and passes the rest through;
- treats null text as empty and processes text of any length without truncation.
"""

"""Exceptions that callers can catch and handle."""


class TopicShelfError(Exception):
    """Base class for all topicshelf exceptions."""


class InvalidRequestError(TopicShelfError, ValueError):
    """An argument, request or setting is invalid."""


class MissingDataError(TopicShelfError):
    """No data exists at the expected input path."""


class UnreadableCorpusError(TopicShelfError):
    """A stored corpus is malformed or lacks a required column."""


class EmptyCorpusError(TopicShelfError):
    """There are no papers to process."""


class TooLargeError(TopicShelfError):
    """Data that must be replicated to every task exceeds its size limit."""


class NotConvergedError(TopicShelfError):
    """An approximation hit its iteration limit before reaching the requested accuracy."""

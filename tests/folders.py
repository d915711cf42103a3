"""Folders on this machine, into which tests put landing files of their own."""

import os


def local_dir(workspace, *parts):
    path = workspace.path(*parts).removeprefix("file:")
    os.makedirs(path, exist_ok=True)
    return path

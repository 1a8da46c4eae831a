"""Phrases and notice templates for detecting common licences."""

# Phrases that assign a label whenever their words appear consecutively.
LICENSE_PHRASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, sentence) pairs taken from the licences' standard notices.
LICENSE_TEMPLATES = (
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

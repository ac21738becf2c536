"""Notices used to detect common licenses, as (label, text) pairs."""

# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# One-line notices and the opening sentences of standard license headers.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    (
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    (
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    (
        "lgpl",
        "GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    ("agpl-3", "Licensed under the GNU Affero General Public License"),
    (
        "agpl-3",
        "GNU Affero General Public License as published by the Free Software Foundation",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    (
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("all-rights-reserved", "All rights reserved"),
)

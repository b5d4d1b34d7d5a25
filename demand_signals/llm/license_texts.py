"""Default phrases and notice templates for license detection."""

# Phrases matched as consecutive words, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices of widely used public licenses, mapped to their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Released under the BSD License": "bsd",
    "Licensed under a Creative Commons Attribution License": "cc-by",
    "Licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "Licensed under CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the GNU General Public License": "gpl",
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

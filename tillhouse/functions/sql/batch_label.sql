[if(len(folders) > 1, folders[1], 'unknown')
 FOR folders IN [string_split(string_split($1, '/landing/')[-1], '/')]][1]
